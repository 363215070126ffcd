"""Resolve the client's effective connection settings on each host."""

from pyspark.sql import DataFrame

from jobtrail.functions.links import api_url

# Client configuration layers, highest precedence first, and the fallback server URL.
CONFIG_LAYERS = ("sys_props", "env_vars", "conf_file")
DEFAULT_SERVER_URL = "http://localhost:10099"


def _layer_fields_sql(field: str) -> str:
    return ", ".join(f"{layer}.{field}" for layer in CONFIG_LAYERS)


def _source_layer_sql(field: str) -> str:
    when_clauses = " ".join(
        f"WHEN {layer}.{field} IS NOT NULL THEN '{layer}'" for layer in CONFIG_LAYERS
    )
    return f"CASE {when_clauses} ELSE 'default' END"


def resolve_hosts(host_settings: DataFrame) -> DataFrame:
    """Return one row per host with its effective ``api_url``, ``username`` and ``history_url``.

    The first layer with a non-null value takes precedence, even if it is empty. ``url_source``
    and ``username_source`` name that layer, or ``default`` when the client falls back to its
    built-in value; the username is then null. ``using_defaults`` is true if both settings fall
    back. ``shadowed`` lists the fields with conflicting values across layers.
    """
    server_url = f"coalesce({_layer_fields_sql('server_url')}, '{DEFAULT_SERVER_URL}')"
    conflicting_fields = ", ".join(
        f"IF(least({_layer_fields_sql(field)}) != greatest({_layer_fields_sql(field)}), '{field}', NULL)"
        for field in ("server_url", "username", "history_url")
    )
    return host_settings.selectExpr(
        "host_id",
        "host_name",
        f"{api_url(server_url)} AS api_url",
        f"{_source_layer_sql('server_url')} AS url_source",
        f"coalesce({_layer_fields_sql('username')}) AS username",
        f"{_source_layer_sql('username')} AS username_source",
        "url_source = 'default' AND username_source = 'default' AS using_defaults",
        f"coalesce({_layer_fields_sql('history_url')}) AS history_url",
        f"array_compact(array({conflicting_fields})) AS shadowed",
    )
