"""DuckDB statements of what some jobs return, used to test them.

Statements that read built dimensions (``ac_ar_dim``, ``pd_dim``, ...) get
them from :func:`with_dimensions`, which defines each one by the statement of
its history over every extract date.
"""

from __future__ import annotations

from importlib import resources

DIMENSIONS = ("ou_dim", "ccy_dim", "pd_dim", "rsc_dim", "cst_dim", "ac_ar_dim")


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def with_dimensions(sql: str) -> str:
    """Prefix a statement with the dimension histories as named subqueries."""
    ctes = ",\n".join(f"{d} as (\n{_body(load(d + '_history'))}\n)" for d in DIMENSIONS)
    body = _body(sql)
    if body.lower().startswith("with "):
        return f"with {ctes},\n{body[5:]}"
    return f"with {ctes}\n{body}"


def fact_of_last_date(fact_sql: str) -> str:
    """Rows of the last extract date only."""
    return (
        f"select * from ({_body(fact_sql)}) f where rpt_dt_dim_id = "
        "(select (year(max(snap_dt)) * 10000 + month(max(snap_dt)) * 100 + day(max(snap_dt)))::int from ar)"
    )


def statement(name: str) -> str:
    """Complete statement for a job, dimensions and wrappers included."""
    if name in STATEMENTS:
        return STATEMENTS[name]()
    return load(name)


def over_fact(name: str, fact: str = "balance_fact_all_dates") -> str:
    """A statement over the fact of every date (``{fact}`` marks where it goes)."""
    return with_dimensions(load(name).replace("{fact}", _body(load(fact))))


STATEMENTS = {
    **{n: (lambda n=n: over_fact(n)) for n in (
        "fact_reconciliation", "unresolved_fact_keys", "balance_by_unit_currency", "balance_by_customer_type", "fact_skew_profile")},
    **{n: (lambda n=n: with_dimensions(load(n))) for n in (
        "replay_dimension_history", "surrogate_key_check", "vanished_keys", "balance_point_in_time",
        "customer_history_timeline", "resolve_account_keys", "current_versions", "dim_as_of", "attribute_change_log",
        "dim_change_set", "expire_versions", "rerun_dim_load", "hash_change_set", "customer_profile")},
    "load_ccy_dim_dated": lambda: load("dated_ccy_dim_history"),
    "load_ou_dim_dated": lambda: load("dated_ou_dim_history"),
    "load_balance_fact": lambda: with_dimensions(fact_of_last_date(load("balance_fact_all_dates"))),
    "load_balance_fact_rows": lambda: with_dimensions(fact_of_last_date(load("balance_fact_rows_all_dates"))),
    "backfill_warehouse": lambda: with_dimensions(load("balance_fact_all_dates")),
    **{f"load_{d}": (lambda d=d: load(f"{d}_history")) for d in DIMENSIONS},
}
