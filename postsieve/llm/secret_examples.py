"""Synthetic labelled findings to bootstrap secret detection until a team has its own triaged data.

Every value is generated from a hash of its row number. None is, or ever was, a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common words in prose and code, used both to generate and to recognise non-secret identifiers.
DICTIONARY = """
    access account action add admin and api app application array auth base buffer build cache call
    change check class client code com config connection content context controller count create
    data date default description document dummy element enter env error event example exception
    factory field file filter for form format from function get group handler header here home http
    image index info input insert instance item key label length lib line list load local log main
    manager map message method model module name new none number object option order output page
    password path placeholder process product property provider query read replace request resource
    response result sample secret server service session set size source src start state status
    store stream string system table target test text the this time token type update url user util
    value version view with write your
""".split()

# Text that precedes a finding. `literal` introduces a quoted password, and `setting` is a
# non-secret option whose name resembles a credential's.
_CONTEXTS = {
    "key": (
        'token = "',
        "api_key: ",
        "export SECRET_KEY=",
        "Authorization: Bearer ",
        "?access_token=",
        '"accessKey": "',
        "X-Auth-Token: ",
        "the key is ",
        "credentials='",
    ),
    "literal": (
        '"password": "',
        'DB_PASSWD = "',
        "client_secret='",
        "pwd: '",
        'passphrase = "',
    ),
    "password": (
        "the password is ",
        "postgres://admin:",
        "PGPASSWORD=",
        "db_pass: ",
        "--passwd ",
    ),
    "setting": (
        'token_type = "',
        "sort_key='",
        "password_file: ",
        "max_tokens=",
        "tokenizer = ",
        "author: ",
        '"keyword": "',
        "publicKey: ",
        'secret_name = "',
        "passenger: ",
    ),
    "public": (
        "commit ",
        "sha256: ",
        'id = "',
        '"checksum": "',
        "etag=",
        'name = "',
        "version: ",
    ),
    "sample": ('example token = "', "dummy_key: ", "fake password='"),
    "prose": (
        "see ",
        "and then ",
        "(",
        "\n",
        'called "',
        "the key to this is not ",
        "note: ",
    ),
}
_TRAILING_CONTEXTS = ('"\n', '", ', " and ", "\n", "'; ", ". ", "")
_PATHS = (
    "src/app.py",
    ".env",
    "deploy/config.yaml",
    "web",
    "",
    "tests/test_login.py",
    "docs/a.md",
)


def generate_synthetic_findings(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate labelled examples of common secrets and false positives.

    Returns `value`, `before`, `after`, `path` and `is_secret`. A key in a provider's format is a
    secret unless it is presented as a sample. A random string is a secret when it follows a
    credential name. So is a password, except in tests and documentation. Plain words count as a
    password only when quoted.
    """
    value_families = _generate_values()
    contexts = {
        name: _choose_string(prefixes, name) for name, prefixes in _CONTEXTS.items()
    }
    samples_df = spark.range(0, n_rows, numPartitions=1).select(
        "id",
        F.sha2(F.col("id").cast("string"), 512).alias("hex"),
        _choose_string(
            [*value_families, "random", "password", "harmless", "harmless"], "family"
        ),
        _choose_string([*contexts, "key", "literal"], "context"),
        _choose_string(_PATHS, "path"),
        *(_choose_string(DICTIONARY, name) for name in ("w0", "w1", "w2", "w3", "w4")),
    )
    base64 = F.regexp_replace(F.base64(F.unhex("hex")), r"\s", "")
    # Pronounceable out-of-vocabulary words, which resemble many identifiers in code.
    pseudowords = F.translate(
        F.concat_ws(" ", "w1", "w3", "w4"), "bcdlmnprst", "pgtrnmblfd"
    )
    alnum = F.translate(base64, "+/=", "")
    samples_df = samples_df.withColumns(
        {"b64": base64, "alnum": alnum, "unlisted": pseudowords}
    )
    is_secret = F.expr("""
        family = 'branded' AND context != 'sample'
        OR family = 'random' AND context IN ('key', 'literal', 'password')
        OR NOT path RLIKE '^(tests|docs)/' AND (
            family = 'password' AND context IN ('key', 'literal', 'password')
            OR family = 'words' AND context = 'literal'
        )
    """)
    return samples_df.select(
        _case_by_name("family", value_families).alias("value"),
        F.concat_ws(" ", "w0", _case_by_name("context", contexts)).alias("before"),
        F.concat(_choose_string(_TRAILING_CONTEXTS, "following"), "w4").alias("after"),
        "path",
        is_secret.alias("is_secret"),
    )


def _generate_values() -> dict[str, Column]:
    exprs_by_family = {
        "random": (
            "left(hex, 32 + 8 * (id % 5))",
            "upper(left(hex, 32 + 8 * (id % 5)))",
            "left(alnum, 16 + id % 33)",
            "left(b64, 22 + id % 43) || repeat('=', id % 3)",
            "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
        ),
        "branded": (
            "'AKIA' || upper(left(alnum, 16))",
            "'ghp_' || left(alnum, 36)",
            "'sk_live_' || left(alnum, 24)",
            "'xoxb-' || crc32(hex) || '-' || left(alnum, 24)",
            "'AIza' || left(alnum, 35)",
            "'eyJ' || left(alnum, 30) || '.eyJ' || right(alnum, 40) || '.' || reverse(alnum)",
            "format_string('-----BEGIN %1$s-----%n%2$s%n-----END %1$s-----', 'PRIVATE KEY', b64)",
        ),
        "password": (
            "left(alnum, 8 + id % 8)",
            "initcap(w1) || crc32(hex) % 100000 || '!' || left(alnum, id % 4)",
            "left(alnum, 4 + id % 5) || '#' || right(alnum, 4) || '$'",
            "translate(split(unlisted, ' ')[0], 'aeo', '430') || id % 10",
            "split(unlisted, ' ')[1] || crc32(hex) % 10000",
            "left(alnum, 3) || substr(',;:=<>&', 1 + id % 7, 1) || right(alnum, 3 + id % 9)",
        ),
        "words": (
            "unlisted",
            "split(unlisted, ' ')[0] || IF(id % 3 = 0, '.', '')",
            "translate(unlisted || ' ' || w2, ' ', substr(' -', 1 + id % 3, 1))",
            "left(translate(hex, '0123456789', 'aeiounrstl'), 8 + id % 16)",
        ),
        "harmless": (
            "concat_ws('_', 'your', w1, 'key', 'here')",
            "repeat(IF(id % 2 = 0, 'x', '0'), 8 + id % 33)",
            "'AKIA' || repeat('X', 16)",
            "'$' || '{' || upper(w1 || '_' || w2) || '}'",
            "w1 || initcap(w2) || initcap(w3) || initcap(w4) || id % 10",
            "replace(initcap(concat_ws(' ', unlisted, w2, IF(id % 2 = 0, w3, ''))), ' ')",
            "concat_ws('_', w1, w2, w3, 'v' || id % 10)",
            "replace(IF(id % 2 = 0, upper(unlisted), unlisted), ' ', '_')",
            "concat_ws('/', '', w1, w2, 2000 + id % 30, w3)",
            "w1 || '.' || w2 || '(' || w3 || ')'",
            "left(repeat(string(crc32(hex)), 3), 8 + id % 14)",
            "left(translate(hex, 'abcdef', ''), 13 + id % 8)",
            "date_add(DATE '2020-01-01', int(id)) || 'T10-30-' || id % 60",
            "w1 || w2 || id % 100 || '@' || w3 || '.org'",
            "w1 || '.' || w2 || '_' || w3 || id % 10",
            "replace(initcap(unlisted), ' ') || '.' || w2 || '(' || w3 || ')'",
            "format_string(array('<%s>', '{{ %s }}', '{%s}', '$%S', '[%S]', '%s[')[id % 6], w1)",
            "array('None', 'null', 'true', 'False', '*****', '...', '%s', '?', 'a', 'of')[id % 10]",
            "string(crc32(hex) % 5000)",
            "concat_ws(' ', initcap(w1), array('your', 'must', 'invalid', 'password')[id % 4], w2)",
        ),
    }
    arrays_by_family = {
        name: F.expr(f"array({', '.join(options)})")
        for name, options in exprs_by_family.items()
    }
    return {
        name: _choose_by_hash(options, name)
        for name, options in arrays_by_family.items()
    }


def _choose_by_hash(options: Column, salt: str) -> Column:
    return options[F.pmod(F.hash("id", F.lit(salt)), F.size(options))]


def _choose_string(options: Sequence[str], name: str) -> Column:
    return _choose_by_hash(F.split(F.lit("~".join(options)), "~"), name).alias(name)


def _case_by_name(column: str, choices: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == name, value) for name, value in choices.items())
    )
