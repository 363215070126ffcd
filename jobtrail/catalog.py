"""Registry of all runnable reports and jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from jobtrail.models import diagnostics, forecasting, log_models, predictions, sizing
from jobtrail.plans.client import control, submitting
from jobtrail.plans.commands import dependencies, fields, lineage, mistakes, settings
from jobtrail.plans.landing import loading, refreshing, retention
from jobtrail.plans.logs import assembly, failures, reading
from jobtrail.plans.polls import history, server
from jobtrail.plans.runs import capacity, executors, outcomes, provenance, recurring
from jobtrail.streaming import command_streams, log_streams, poll_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        control.status_lookups,
        control.kill_requests,
        control.dispatch_commands,
        control.call_answers,
        control.kill_latency,
        control.abandoned_job_fates,
        control.job_origins,
        control.stale_status_lookups,
        control.host_settings_audit,
        submitting.build_requests,
        submitting.submit_and_follow,
        submitting.job_transcripts,
        loading.ingest_landing_lines,
        loading.merge_landing_records,
        refreshing.refresh_job_outcomes,
        retention.expire_job_records,
        dependencies.dependency_inventory,
        dependencies.package_version_audit,
        dependencies.frequent_package_sets,
        dependencies.dependency_clusters,
        dependencies.similar_job_configs,
        fields.parse_submissions,
        fields.classify_submissions,
        fields.explode_dependencies,
        fields.effective_conf,
        fields.requested_resources,
        fields.canonical_commands,
        lineage.downstream_impact,
        lineage.job_criticality,
        mistakes.dropped_option_report,
        mistakes.rejection_recovery,
        mistakes.duplicate_submissions,
        settings.conf_overrides,
        settings.conf_key_usage,
        settings.conf_drift,
        settings.credential_settings_audit,
        settings.proxy_user_audit,
        history.decode_statuses,
        history.latest_status,
        history.error_streaks,
        history.job_outcomes,
        history.state_transitions,
        history.compact_status_history,
        history.job_record_audit,
        server.outage_windows,
        server.server_instance_health,
        server.approx_active_counts,
        server.approx_poll_gap_quantiles,
        capacity.queue_usage_rollup,
        capacity.queue_wait_percentiles,
        capacity.peak_concurrency,
        executors.executor_efficiency,
        provenance.input_provenance,
        outcomes.job_runs,
        outcomes.outcome_rollup,
        outcomes.submission_funnel,
        outcomes.false_successes,
        outcomes.failure_signatures,
        recurring.runtime_regressions,
        recurring.flaky_jobs,
        recurring.overlapping_runs,
        recurring.breaking_changes,
        recurring.retry_chains,
        assembly.assemble_logs,
        assembly.archive_job_logs,
        assembly.log_fetch_audit,
        assembly.log_refetch_plan,
        failures.failed_job_log_tails,
        failures.failure_root_causes,
        failures.log_template_counts,
        failures.novel_failure_lines,
        failures.similar_past_failures,
        reading.parse_log_events,
        reading.search_logs,
        reading.log_term_index,
        reading.approx_noisy_messages,
        command_streams.stream_command_intake,
        command_streams.stream_unanswered_commands,
        command_streams.stream_login_sessions,
        log_streams.stream_log_lines,
        log_streams.stream_log_error_bursts,
        poll_streams.stream_job_events,
        poll_streams.stream_current_status,
        poll_streams.stream_poll_error_rates,
        poll_streams.stream_silent_jobs,
        diagnostics.cluster_diagnostics,
        forecasting.forecast_daily_submissions,
        log_models.log_anomaly_scores,
        log_models.learn_log_templates,
        predictions.predict_job_failure,
        predictions.predict_run_seconds,
        sizing.recommend_resources,
    )
}
