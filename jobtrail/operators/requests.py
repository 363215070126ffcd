"""Derive the effective server request for each valid submission, without shuffling."""

from pyspark.sql import DataFrame

from jobtrail.functions.documents import to_json_string
from jobtrail.functions.settings import last_assignment_per_key, last_assigned_value
from jobtrail.functions.sql import let

# The settings and job name that the client adds to a request automatically.
DEFAULT_SETTINGS = {"spark.kubernetes.driver.label.submitted-by": "spark-submit"}
FORCED_SETTINGS = {"spark.submit.deployMode": "cluster"}
PROXY_USER_KEY = "hive.server2.proxy.user"
DEFAULT_JOB_NAME = "spark-submit-job"

# Request JSON fields, in order, mapped to their submission column and data type.
REQUEST_FIELDS = {
    "batchType": ("batch_type", "string"),
    "className": ("class_name", "string"),
    "resource": ("resource", "string"),
    "proxyUser": ("proxy_user", "string"),
    "queue": ("queue", "string"),
    "name": ("name", "string"),
    "conf": ("conf", "map<string,string>"),
    "pyFiles": ("py_files", "array<string>"),
    "files": ("files", "array<string>"),
    "jars": ("jars", "array<string>"),
    "archives": ("archives", "array<string>"),
    "packages": ("packages", "array<string>"),
    "repositories": ("repositories", "array<string>"),
    "args": ("args", "array<string>"),
}
REQUEST_TYPE = "struct<{}>".format(
    ", ".join(
        f"{field}: {data_type}" for field, (_, data_type) in REQUEST_FIELDS.items()
    )
)

# Resource config keys and their Spark defaults.
COUNT_SETTINGS = {
    "executors": ("spark.executor.instances", 2),
    "executor_cores": ("spark.executor.cores", 1),
    "driver_cores": ("spark.driver.cores", 1),
}
MEMORY_SETTINGS = {
    "executor_mib": ("spark.executor.memory", 1024),
    "driver_mib": ("spark.driver.memory", 1024),
}

EFFECTIVE_QUEUE = (
    f"nullif({last_assigned_value('assignments', 'spark.yarn.queue')}, '')"
)


def _setting_struct_sql(key: str, value: str, origin: str) -> str:
    return f"named_struct('key', {key}, 'value', {value}, 'origin', '{origin}')"


def _settings_layer_sql(settings: dict[str, str], origin: str) -> str:
    entries = (
        _setting_struct_sql(f"'{key}'", f"'{value}'", origin)
        for key, value in settings.items()
    )
    return f"array({', '.join(entries)})"


_PROXY_SETTING = _setting_struct_sql(f"'{PROXY_USER_KEY}'", "proxy_user", "forced")

# A submission's ``(key, value, origin)`` settings. Later layers override earlier ones.
EFFECTIVE_SETTINGS = last_assignment_per_key(f"""concat(
        {_settings_layer_sql(DEFAULT_SETTINGS, "default")},
        transform(assignments, given -> {_setting_struct_sql("given.key", "given.value", "user")}),
        {_settings_layer_sql(FORCED_SETTINGS, "forced")},
        IF(proxy_user != '', array({_PROXY_SETTING}), array()))""")
# The effective settings as a map, sorted by key so equal requests serialize to identical JSON.
EFFECTIVE_CONF = let(
    "won", f"sort_array({EFFECTIVE_SETTINGS})", "map_from_arrays(won.key, won.value)"
)


def _null_if_empty_sql(column: str, data_type: str) -> str:
    if column == "conf":
        return EFFECTIVE_CONF
    if column == "name":
        return f"coalesce(nullif(name, ''), '{DEFAULT_JOB_NAME}')"
    return (
        f"nullif({column}, '')"
        if data_type == "string"
        else f"nullif({column}, array())"
    )


# A submission's request as a struct. Empty fields are null, so JSON writers omit them.
REQUEST = "struct({})".format(
    ", ".join(
        f"{_null_if_empty_sql(*source)} AS {field}"
        for field, source in REQUEST_FIELDS.items()
    )
)
REQUEST_JSON = to_json_string(REQUEST)


def effective_conf(submissions: DataFrame) -> DataFrame:
    """Return one ``(submission_id, key, value, origin)`` row per setting of each valid submission.

    ``origin`` is the config layer that supplied the value: ``default``, ``user`` or ``forced``.
    """
    return submissions.filter("action = 'submit'").selectExpr(
        "submission_id", f"inline({EFFECTIVE_SETTINGS})"
    )


def build_requests(submissions: DataFrame) -> DataFrame:
    """Build ``(submission_id, request, request_json)`` for each valid submission. Nothing is sent."""
    return submissions.filter("action = 'submit'").selectExpr(
        "submission_id",
        f"{REQUEST} AS request",
        f"{to_json_string('request')} AS request_json",
    )


def get_rejected_commands(submissions: DataFrame) -> DataFrame:
    """Return the commands that the client rejects, unchanged, with their ``reject_reason``."""
    return submissions.filter("action = 'reject'").selectExpr(
        "submission_id", "argv", "invoked_at", "login", "host_id", "reject_reason"
    )


def _parse_count_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, r'\A[0-9]{{1,6}}\z', 0) AS BIGINT)"


def _parse_mebibytes_sql(text: str) -> str:
    number = r"try_cast(regexp_extract(size, r'(?i)\A([0-9]{1,6})([mgt]b?)?\z', 1) AS BIGINT)"
    multiplier = "IF(size RLIKE '[tT]', 1024 * 1024, IF(size RLIKE '[gG]', 1024, 1))"
    return let("size", text, f"{number} * {multiplier}")


def requested_resources(submissions: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the cores and memory (MiB) requested by each valid submission, plus ``extra_exprs``.

    The client does not validate resource settings. An unparseable value becomes null, as does any
    total that depends on it, and its key is listed in ``bad_keys``.
    """
    parsers = [
        (COUNT_SETTINGS, _parse_count_sql),
        (MEMORY_SETTINGS, _parse_mebibytes_sql),
    ]
    resource_exprs = [
        parse(f"coalesce({last_assigned_value('assignments', key)}, '{default}')")
        + f" AS {column}"
        for settings, parse in parsers
        for column, (key, default) in settings.items()
    ]
    invalid_keys_sql = ", ".join(
        f"IF({column} IS NULL, '{key}', NULL)"
        for column, (key, _) in (COUNT_SETTINGS | MEMORY_SETTINGS).items()
    )
    return (
        submissions.filter("action = 'submit'")
        .selectExpr("submission_id", *extra_exprs, *resource_exprs)
        .selectExpr(
            "*",
            "executors * executor_cores + driver_cores AS total_cores",
            "executors * executor_mib + driver_mib AS total_mib",
            f"sort_array(array_compact(array({invalid_keys_sql}))) AS bad_keys",
        )
    )
