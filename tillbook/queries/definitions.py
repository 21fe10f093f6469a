"""Independent reference implementations of the queries in DuckDB SQL.

A `.sql` file may reference the shop's tables and the following CTEs, which are prepended to it:

- `history`, `restated`, `arrivals`, `updates`, `exported`: the cleaned rows of `raw_transactions`,
  `restated_orders`, `daily_orders`, `order_updates` and `export_orders`. In addition to the cleaned
  columns, they include `order_value`, the amount after discount regardless of order status.
- `sales`: the completed orders in `history`.
- `export_cells`, `export_orders`: `export_lines` split into CSV fields, and parsed as raw orders.
- `current_orders`: each order's latest update, falling back to its latest arrival.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_EXPORT_CELLS_SQL = r"""
SELECT *,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       trim(line_text, ' ') = '' AS is_blank,
       [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(
            ',' || regexp_replace(line_text, '^\x{FEFF}', if(is_header, '', '\0')),
            ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
FROM export_lines
"""

_EXPORT_ORDERS_SQL = r"""
SELECT file_id, line_no,
       nullif(cells[1], '') AS order_id,
       nullif(cells[2], '') AS customer_id,
       nullif(cells[3], '') AS customer_name,
       nullif(cells[4], '') AS city,
       nullif(cells[5], '') AS category,
       nullif(cells[6], '') AS product_name,
       if(cells[7] SIMILAR TO '-?\d+(\.\d+)?', try_cast(cells[7] AS DECIMAL(18, 6)), NULL)
           AS unit_price,
       if(cells[8] SIMILAR TO '-?\d+', try_cast(cells[8] AS INTEGER), NULL) AS quantity,
       if(cells[9] SIMILAR TO '-?\d+(\.\d+)?', try_cast(cells[9] AS DECIMAL(9, 6)), NULL)
           AS discount_percent,
       nullif(cells[10], '') AS payment_method,
       nullif(cells[11], '') AS order_status,
       if(cells[12] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d',
          try_strptime(cells[12], '%Y-%m-%d %H:%M:%S'), NULL) AS order_timestamp
FROM export_cells
WHERE NOT is_header AND NOT is_blank
"""

_CLEANED_SQL_TEMPLATE = """
SELECT * REPLACE (coalesce(nullif(customer_name, ''), 'Unknown Customer') AS customer_name,
                  coalesce(nullif(city, ''), 'Unknown City') AS city),
       round(unit_price::DECIMAL(28, 6) * quantity, 2)::DECIMAL(28, 2) AS gross_amount,
       round(gross_amount * discount_percent, 2)::DECIMAL(28, 2) AS discount_amount,
       gross_amount - discount_amount AS order_value,
       CASE WHEN order_status = 'COMPLETED' THEN order_value ELSE 0 END AS net_revenue,
       order_status = 'COMPLETED' AS is_successful_sale,
       order_timestamp::DATE AS order_date,
       strftime(order_timestamp, '%Y-%m') AS order_month,
       hour(order_timestamp)::INTEGER AS order_hour
FROM {source}
WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
"""

_CURRENT_ORDERS_SQL = """
SELECT * FROM (FROM arrivals UNION ALL BY NAME FROM updates)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC, arrival_id DESC
) = 1
"""

_SHARED_RELATIONS = {
    "export_cells": _EXPORT_CELLS_SQL,
    "export_orders": _EXPORT_ORDERS_SQL,
    "exported": _CLEANED_SQL_TEMPLATE.format(source="export_orders"),
    "history": _CLEANED_SQL_TEMPLATE.format(source="raw_transactions"),
    "restated": _CLEANED_SQL_TEMPLATE.format(source="restated_orders"),
    "arrivals": _CLEANED_SQL_TEMPLATE.format(source="daily_orders"),
    "updates": _CLEANED_SQL_TEMPLATE.format(source="order_updates"),
    "sales": "SELECT * FROM history WHERE is_successful_sale",
    "current_orders": _CURRENT_ORDERS_SQL,
}


def load_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for `query` with shared CTEs, or None if it has no `.sql` file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _SHARED_RELATIONS.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
