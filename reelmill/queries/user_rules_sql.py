"""DuckDB reference queries for the example cleaning rules."""

from reelmill.queries.shared_sql import decimal

_AMOUNTS = ", ".join(
    f"coalesce({decimal(name)}, 0) AS {name}"
    for name in ("budget", "revenue", "runtime")
)
_PROFIT = "CASE WHEN revenue > 0 AND budget > 0 THEN revenue - budget END AS profit"

APPLY_USER_RULES = f"""
SELECT src_order, title, len(list_filter(string_split(title, ' '), lambda word: word <> ''))::INTEGER AS title_words,
    budget, revenue, runtime, {_PROFIT}
FROM (SELECT src_order, coalesce(nullif(title, ''), original_title) AS title, {_AMOUNTS} FROM catalog_rows)"""

MAP_COLUMNS = f"SELECT src_order, {_AMOUNTS} FROM catalog_updates"

MAP_ROWS = f"SELECT src_order, budget, revenue, {_PROFIT} FROM ({MAP_COLUMNS})"
