"""Parse command lines into typed, validated submissions. All transformations are shuffle-free
and also work on streaming DataFrames, except for the ``get_latest_by_name`` aggregation.
"""

from string import ascii_lowercase

from pyspark.sql import DataFrame

from jobtrail.functions.settings import format_settings, last_assignment_per_key
from jobtrail.functions.sql import with_columns_computed_once, parse_exprs, map_lookup
from jobtrail.functions.text import trim_whitespace

# Client options, mapped to the field or setting they populate. Each option takes one value.
SCALAR_OPTIONS = {
    "--name": "name",
    "--class": "class_name",
    "--proxy-user": "proxy_user",
    "--queue": "queue",
    "--status": "status_batch_id",
    "--kill": "kill_batch_id",
    "--driver-cores": "driver_cores",
    "--deploy-mode": "deploy_mode",
}
LIST_OPTIONS = {
    "--py-files": "py_files",
    "--files": "files",
    "--jars": "jars",
    "--archives": "archives",
    "--packages": "packages",
    "--repositories": "repositories",
}
SETTING_OPTIONS = {
    "--driver-memory": "spark.driver.memory",
    "--driver-cores": "spark.driver.cores",
    "--driver-class-path": "spark.driver.extraClassPath",
    "--driver-java-options": "spark.driver.extraJavaOptions",
    "--driver-library-path": "spark.driver.extraLibraryPath",
    "--executor-memory": "spark.executor.memory",
    "--executor-cores": "spark.executor.cores",
    "--num-executors": "spark.executor.instances",
    "--total-executor-cores": "spark.cores.max",
    "--queue": "spark.yarn.queue",
}
OPTION_ALIASES = {"-c": "--class"}
KNOWN_OPTIONS = tuple(
    dict.fromkeys(
        [
            "--conf",
            "--properties-file",
            *SCALAR_OPTIONS,
            *LIST_OPTIONS,
            *SETTING_OPTIONS,
        ]
    )
)

DEPENDENCY_KINDS = tuple(LIST_OPTIONS.values())

_OPTION_ROLE_CODES = dict(
    zip(KNOWN_OPTIONS, ascii_lowercase[: len(KNOWN_OPTIONS)], strict=True)
)


def looks_like_resource(token: str) -> str:
    """Return a SQL predicate for whether the client treats the token as a job's jar or script."""
    return f"""(endswith({token}, '.jar') OR endswith({token}, '.py')
                OR startswith({token}, 'local://') OR startswith({token}, 'oss://'))"""


def _token_roles_sql() -> str:
    """Return SQL that encodes ``tokens`` as a string with one role code per token.

    * ``_``: a known option; ``a`` to ``x``: the value of the option with that code.
    * ``K``: a trailing known option with no value.
    * ``U``: an unknown ``--option``; ``S``: the token it consumes.
    * ``R``: a token that looks like a resource; ``W``: any other token.

    A token's role depends on the previous token's role: in ``--name --class``, ``--class`` is a
    value. Tokens are therefore labelled independently, then paired from left to right by regex
    replacement. The temporary codes ``1`` and ``2`` mark ``R`` and ``W`` tokens that start with
    ``-``, which an unknown option cannot consume.
    """
    is_resource = looks_like_resource("token")
    option_pos = f"find_in_set({map_lookup('token', OPTION_ALIASES, 'token')}, '{','.join(KNOWN_OPTIONS)}')"
    fallback_code = f"CASE WHEN startswith(token, '--') THEN 'U' WHEN {is_resource} THEN '1' ELSE '2' END"
    option_code = (
        f"get(split('{''.join(_OPTION_ROLE_CODES.values())}', ''), {option_pos} - 1)"
    )
    role_code = f"IF(startswith(token, '-'), coalesce({option_code}, {fallback_code}), IF({is_resource}, 'R', 'W'))"
    roles = f"array_join(transform(tokens, token -> {role_code}), '')"
    for pattern, replacement in [
        ("([a-z]).", "_$1"),
        ("(?<!_)[a-z]", "K"),
        ("U[RW]", "US"),
    ]:
        roles = f"regexp_replace({roles}, '{pattern}', '{replacement}')"
    return f"replace(replace({roles}, '1', 'R'), '2', 'W')"


def _last_option_value_sql(option: str) -> str:
    pos_from_end = f"instr(reverse(_roles), '{_OPTION_ROLE_CODES[option]}')"
    return f"get(tokens, size(tokens) - {pos_from_end})"


def _tokens_with_roles_sql(roles: str) -> str:
    """Return SQL that selects the ``(role, token, next)`` structs whose role is in ``roles``."""
    candidates = f"IF(_roles RLIKE '[{roles}]', _parts, array())"
    return f"filter({candidates}, p -> contains('{roles}', p.role))"


def _list_items_sql(option: str) -> str:
    raw_items = f"split(array_join({_tokens_with_roles_sql(_OPTION_ROLE_CODES[option])}.token, ','), ',')"
    return f"array_remove(transform(array_remove({raw_items}, ''), item -> {trim_whitespace('item')}), '')"


def _assignments_sql() -> str:
    keys_by_role = {
        _OPTION_ROLE_CODES[option]: key for option, key in SETTING_OPTIONS.items()
    }
    setting_tokens = _tokens_with_roles_sql(
        _OPTION_ROLE_CODES["--conf"] + "".join(keys_by_role)
    )
    is_conf = f"p.role = '{_OPTION_ROLE_CODES['--conf']}'"
    return f"""transform(filter({setting_tokens}, p -> NOT {is_conf} OR instr(p.token, '=') > 1), p -> IF(
        {is_conf},
        named_struct('key', substring_index(p.token, '=', 1),
                     'value', substr(p.token, instr(p.token, '=') + 1)),
        named_struct('key', {map_lookup("p.role", keys_by_role)}, 'value', p.token)))"""


_DROPPED_TOKENS = f"""flatten(transform(
    filter({_tokens_with_roles_sql("KUS_")}, p -> p.role != '_' OR p.token = '--properties-file'
                                  OR (p.token = '--conf' AND instr(p.next, '=') <= 1)),
    p -> IF(p.role = '_', array(p.token, p.next), array(p.token))))"""

_UNKNOWN_OPTIONS = f"""transform({_tokens_with_roles_sql("U")}, p -> named_struct(
    'token', p.token, 'swallowed', IF(startswith(p.next, '-'), NULL, p.next)))"""


def parse_submissions(commands: DataFrame) -> DataFrame:
    """Parse each command's non-null ``tokens`` into columns, following the client's rules.

    A known option always consumes the next token. An unknown ``--option`` is dropped, along with
    the next token unless that starts with ``-``. The first remaining token that looks like a jar
    or script becomes ``resource``, and the others become ``args``. Scalars and ``conf`` keys keep
    their last value, while lists accumulate.

    Three columns help trace discarded input: ``dropped_tokens``, ``unknown_options`` (each with
    the token it consumed) and ``assignments`` (every supplied setting, in order).
    """
    cleaned = commands.selectExpr(
        "*", "coalesce(array_compact(argv), array()) AS tokens"
    )
    labelled = with_columns_computed_once(
        cleaned, _roles=_token_roles_sql()
    ).selectExpr(
        "*",
        "instr(_roles, 'R') - 1 AS _resource_at",
        """CAST(arrays_zip(split(_roles, ''), tokens, slice(tokens, 2, size(tokens)))
                AS ARRAY<STRUCT<role: STRING, token: STRING, next: STRING>>) AS _parts""",
    )
    return labelled.selectExpr(
        *cleaned.columns,
        *(
            f"{_last_option_value_sql(option)} AS {field}"
            for option, field in SCALAR_OPTIONS.items()
        ),
        "get(tokens, _resource_at) AS resource",
        "IF(endswith(resource, '.py'), 'PYSPARK', 'SPARK') AS batch_type",
        "filter(_parts, (p, i) -> p.role IN ('R', 'W') AND i != _resource_at).token AS args",
        *(
            f"{_list_items_sql(option)} AS {field}"
            for option, field in LIST_OPTIONS.items()
        ),
        f"{_assignments_sql()} AS assignments",
        f"map_from_entries({last_assignment_per_key('assignments')}) AS conf",
        f"{_DROPPED_TOKENS} AS dropped_tokens",
        f"{_UNKNOWN_OPTIONS} AS unknown_options",
    )


def classify_submissions(submissions: DataFrame) -> DataFrame:
    """Classify each parsed command by the action the client takes.

    ``action`` is ``help``, ``status``, ``kill``, ``submit`` or ``reject``. Rejected commands have
    a ``reject_reason``. ``deploy_warning`` flags submissions that request a deploy mode other
    than ``cluster``; they still run in cluster mode.
    """
    return submissions.selectExpr(
        "*",
        """CASE
            WHEN tokens IN (array(), array('--help'), array('-h')) THEN 'help'
            WHEN status_batch_id IS NOT NULL THEN IF(kill_batch_id IS NULL, 'status', 'reject')
            WHEN kill_batch_id IS NOT NULL THEN 'kill'
            WHEN resource IS NOT NULL AND (batch_type = 'PYSPARK' OR class_name != '') THEN 'submit'
            ELSE 'reject' END AS action""",
        """CASE
            WHEN action != 'reject' THEN NULL
            WHEN kill_batch_id IS NOT NULL THEN 'STATUS_AND_KILL'
            WHEN resource IS NULL THEN 'MISSING_RESOURCE'
            ELSE 'MISSING_CLASS' END AS reject_reason""",
        r"""CASE
            WHEN action != 'submit' THEN NULL
            WHEN deploy_mode RLIKE r'(?i)\Aclient\z' THEN 'CLIENT_UNSUPPORTED'
            WHEN NOT deploy_mode RLIKE r'(?i)\A(cluster)?\z' THEN 'INVALID_MODE'
            END AS deploy_warning""",
    )


# SQL expression for a submission's dependencies as one array of ``(kind, pos, item)`` structs.
DEPENDENCIES = "concat({})".format(
    ", ".join(
        f"transform({kind}, (item, pos) -> struct('{kind}' AS kind, pos AS pos, item AS item))"
        for kind in DEPENDENCY_KINDS
    )
)

# A submission's settings and dependencies as distinct strings, e.g. "conf:key=value", "jars:a.jar".
SIMILARITY_FEATURES = f"""array_union(
    transform(map_entries(conf), setting -> concat('conf:', setting.key, '=', setting.value)),
    transform({DEPENDENCIES}, need -> concat(need.kind, ':', need.item)))"""


def explode_dependencies(submissions: DataFrame) -> DataFrame:
    """Explode dependencies to ``(submission_id, kind, pos, item)``, keeping order and duplicates."""
    return submissions.selectExpr("submission_id", f"inline({DEPENDENCIES})")


def build_canonical_commands(submissions: DataFrame) -> DataFrame:
    """Return ``(submission_id, argv)`` with a normalized command line for each valid submission.

    The command produces the same request as the original. Options appear once in a fixed order,
    settings use ``--conf`` sorted by key, and tokens the client would drop are omitted.
    """
    scalar_args = [
        f"IF({SCALAR_OPTIONS[option]} != '', array('{option}', {SCALAR_OPTIONS[option]}), array())"
        for option in ("--name", "--class", "--proxy-user", "--queue")
    ]
    conf_args = f"flatten(transform({format_settings('conf')}, setting -> array('--conf', setting)))"
    list_args = [
        f"IF(size({field}) > 0, array('{option}', array_join({field}, ',')), array())"
        for option, field in LIST_OPTIONS.items()
    ]
    argv = f"concat({', '.join([*scalar_args, conf_args, *list_args])}, array(resource), args)"
    return submissions.filter("action = 'submit'").selectExpr(
        "submission_id", f"{argv} AS argv"
    )


def get_latest_by_name(submissions: DataFrame, **columns: str) -> DataFrame:
    """Return one row per non-empty ``name``, computing ``columns`` from its latest submission."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return (
        submissions.filter("name != ''")
        .selectExpr(
            "name",
            "struct(invoked_at, submission_id) AS age",
            f"struct({fields}) AS row",
        )
        .groupBy("name")
        .agg(*parse_exprs("max_by(row, age) AS latest"))
        .selectExpr("name", "latest.*")
    )
