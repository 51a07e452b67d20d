"""SQL fragments shared by the expected-result SQL of the jobs (DuckDB dialect)."""


def valid_date_sql(column: str) -> str:
    """DATE of valid date text (yyyy-MM-dd or yyyy-MM-dd HH:mm:ss, a real date and
    time), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({column}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
        f"THEN CAST(try_strptime(substr({column}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def timestamp_text_sql(column: str) -> str:
    """Valid date text as yyyy-MM-dd HH:mm:ss, a bare date at midnight, else NULL."""
    return (
        f"(CASE WHEN {valid_date_sql(column)} IS NOT NULL THEN "
        f"CASE WHEN length({column}) = 10 THEN {column} || ' 00:00:00' ELSE {column} END END)"
    )


def dealdate_sql(column: str) -> str:
    return f"strftime({valid_date_sql(column)}, '%Y%m%d')"


def raw_text_sql(prefix: str = "") -> str:
    """The order columns as raw text, as the raw layer stores them."""
    cols = ["orderkey", "custkey", "orderstatus", "totalprice", "orderdate", "orderpriority", "clerk", "shippriority", "comment"]
    return ", ".join(f"CAST({prefix}{c} AS VARCHAR) AS {c}" for c in cols)
