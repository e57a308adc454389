"""Shared text of the reference SQL that states, in plain DuckDB SQL, what each report returns.

The reference SQL is an independent second statement of a report, used to check
the Spark jobs.  It runs over views named after the delivered tables.
"""

from __future__ import annotations

# Padding characters removed around channel labels: space, tab, CR, LF.
PAD = "' ' || chr(9) || chr(13) || chr(10)"

ISO_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
US_RE = "'[0-9]{2}/[0-9]{2}/[0-9]{4}'"


def parsed_date(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, {ISO_RE}) "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({text}, {US_RE}) "
            f"THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END)")


def iso_date(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, {ISO_RE}) "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)")


def us_date(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, {US_RE}) "
            f"THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END)")


CHANNEL_KEYS = (f"(SELECT upper(trim(channel, {PAD})) AS ck, min(channel) AS canonical "
                f"FROM channel_terms GROUP BY 1)")

# Clean orders (with exported_at) and sales (clean orders with a catalog SKU).
CLEAN_CTES = f"""
latest_export AS (
  SELECT * FROM order_export
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
),
clean AS (
  SELECT e.order_id, {parsed_date('e.order_date')} AS order_date, e.sku,
         coalesce(k.canonical, e.channel) AS channel, e.units_sold, e.unit_price,
         coalesce(e.discount_amount, CAST(0 AS DECIMAL(10,2))) AS discount_amount,
         coalesce(e.shipping_cost, CAST(6.50 AS DECIMAL(10,2))) AS shipping_cost,
         e.platform_fee,
         CASE WHEN e.return_flag = 'True' THEN TRUE WHEN e.return_flag = 'False' THEN FALSE END
           AS return_flag,
         e.exported_at,
         e.unit_price * e.units_sold AS rev
  FROM latest_export e LEFT JOIN {CHANNEL_KEYS} k ON upper(trim(e.channel, {PAD})) = k.ck
),
sales AS (
  SELECT c.*, p.product_name, p.category, p.color, p.cost_of_goods,
         p.cost_of_goods * c.units_sold AS cost
  FROM clean c JOIN product_catalog p ON c.sku = p.sku
)"""


def with_clean(body: str) -> str:
    return f"WITH {CLEAN_CTES}\n{body}"


def with_clean_and(ctes: str, body: str) -> str:
    return f"WITH {CLEAN_CTES},\n{ctes}\n{body}"


def _whole(x: str, in_scale: int) -> str:
    """An exact decimal with at most ``in_scale`` places as a whole number of 10^-in_scale units."""
    return f"CAST(CAST(({x}) AS DECIMAL(38,{in_scale})) * {10 ** in_scale} AS HUGEINT)"


def round2(n: str, d: str, times: int = 100, in_scale: int = 2, out: str = "DECIMAL(12,2)") -> str:
    """``n / d * times`` rounded half away from zero to 2 places, in exact integer arithmetic."""
    nn = _whole(n, in_scale)
    dd = _whole(d, in_scale)
    q = f"((2 * abs({nn}) * {times * 100} + abs({dd})) // (2 * abs({dd})))"
    return (f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST(sign({nn}) * sign({dd}) * {q} AS DECIMAL(38,0)) "
            f"* 0.01 AS {out}) END)")


def frac(n: str, d: str, in_scale: int = 2) -> str:
    """Unrounded ``n / d`` as a double from exact whole-number sides."""
    return (f"(CASE WHEN ({d}) <> 0 THEN CAST({_whole(n, in_scale)} AS DOUBLE) "
            f"/ CAST({_whole(d, in_scale)} AS DOUBLE) END)")


def pct(n: str, d: str, in_scale: int = 2) -> str:
    return (f"(CASE WHEN ({d}) <> 0 THEN CAST({_whole(n, in_scale)} AS DOUBLE) * 100.0 "
            f"/ CAST({_whole(d, in_scale)} AS DOUBLE) END)")


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,2))"
