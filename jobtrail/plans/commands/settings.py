"""Reports on configuration usage, overrides and drift, plus credential and proxy user audits."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.settings import last_assigned_value
from jobtrail.functions.sql import with_columns_computed_once, parse_exprs
from jobtrail.functions.text import fingerprint
from jobtrail.operators.joins import with_group_totals
from jobtrail.operators.ordered import OrderedGroups, previous_non_null
from jobtrail.operators.requests import (
    EFFECTIVE_CONF,
    EFFECTIVE_SETTINGS,
    PROXY_USER_KEY,
)
from jobtrail.plans.records import Records

CREDENTIAL_WORDS = ("password", "secret", "token", "accesskey")


def conf_overrides(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find user-supplied values overridden by a later option or a client-enforced value."""
    settings = Records(spark, input_dir).submits.selectExpr(
        "submission_id", "assignments", f"{EFFECTIVE_SETTINGS} AS settings"
    )
    effective_entries = (
        "transform(settings, setting -> struct(setting.key, setting.value))"
    )
    overridden_values = (
        "filter(assignments, given -> given.key = key AND given.value != value).value"
    )
    return (
        with_columns_computed_once(
            settings, contested=f"array_except(assignments, {effective_entries}).key"
        )
        .filter("size(contested) > 0")
        .selectExpr(
            "submission_id",
            "assignments",
            "inline(filter(settings, setting -> array_contains(contested, setting.key)))",
        )
        .selectExpr(
            "submission_id",
            "key",
            "value",
            "origin",
            f"{overridden_values} AS lost_values",
        )
    )


def conf_key_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report usage counts and the most common value for each user-supplied config key."""
    settings = Records(spark, input_dir).submits.selectExpr(
        "login", "inline(map_entries(conf))"
    )
    # Grouping sets count by value and by login in one pass; per-login rows have a null value.
    return (
        settings.groupingSets(
            [["key", "value"], ["key", "login"]], "key", "value", "login"
        )
        .agg(*parse_exprs("count(*) AS uses"))
        .groupBy("key")
        .agg(
            *parse_exprs(
                "sum(uses) FILTER (WHERE value IS NOT NULL) AS submissions",
                "count(login) AS logins",
                "count(value) AS distinct_values",
                "min(struct(-uses AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top",
            )
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "-top.rank / submissions AS top_share",
        )
    )


def conf_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report settings added, removed or changed between consecutive submissions of a job name."""
    named_submissions = (
        Records(spark, input_dir)
        .submits.filter("name != ''")
        .selectExpr("submission_id", "name", "invoked_at", f"{EFFECTIVE_CONF} AS conf")
    )
    new_entries = "map_entries(conf)"
    old_entries = "map_entries(before.conf)"
    changed_keys = f"array_union(array_except({new_entries}, {old_entries}).key, array_except({old_entries}, {new_entries}).key)"
    return (
        OrderedGroups.by_sorting(
            named_submissions, ["name"], "invoked_at", "submission_id"
        )
        .scan(before=previous_non_null("struct(submission_id, conf)"))
        .selectExpr("*", f"explode({changed_keys}) AS key")
        .selectExpr(
            "submission_id",
            "key",
            "name",
            "before.submission_id AS previous_id",
            """CASE WHEN before.conf[key] IS NULL THEN 'added'
                    WHEN conf[key] IS NULL THEN 'removed' ELSE 'changed' END AS change""",
            "before.conf[key] AS old_value",
            "conf[key] AS new_value",
        )
    )


def credential_settings_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report credentials passed as settings, which the client prints, and how widely each is used.

    Values are compared by digest. Neither values nor digests are returned or persisted, which is
    why the commands are read twice rather than checkpointed.
    """
    pattern = f"(?i)({'|'.join(CREDENTIAL_WORDS)})"
    credentials = (
        Records(spark, input_dir)
        .parsed.filter(f"array_join(argv, ' ') RLIKE '{pattern}'")
        .selectExpr("submission_id", "login", "invoked_at", "inline(map_entries(conf))")
        .filter(f"value != '' AND (key RLIKE '{pattern}' OR value RLIKE '{pattern}=')")
        .selectExpr("* EXCEPT (value)", f"{fingerprint('value')} AS digest")
    )
    return with_group_totals(
        credentials,
        "digest",
        "count(*) AS uses",
        "count(DISTINCT login) AS logins",
        "min(invoked_at) AS first_seen",
    ).selectExpr(
        "submission_id",
        "key",
        f"IF(key RLIKE '{pattern}', 'key', 'value') AS found_in",
        "login",
        "uses",
        "logins",
        "first_seen",
    )


def proxy_user_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Who submits jobs as whom, whether by ``--proxy-user`` or through a plain setting."""
    submissions = Records(spark, input_dir).submits
    return (
        with_columns_computed_once(
            submissions, by_setting=last_assigned_value("assignments", PROXY_USER_KEY)
        )
        .selectExpr(
            "*", "nullif(proxy_user, '') AS forced", "nvl(forced, by_setting) AS run_as"
        )
        .filter("run_as != ''")
        .groupBy("login", "run_as")
        .agg(
            *parse_exprs(
                "count(*) AS submissions",
                "count_if(forced IS NULL) AS via_conf",
                "count_if(forced != by_setting) AS overridden",
                "count(DISTINCT host_id) AS hosts",
                "min(invoked_at) AS first_seen",
                "max(invoked_at) AS last_seen",
            )
        )
    )
