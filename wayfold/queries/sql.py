"""Common table expressions (CTEs) shared by the DuckDB statements that define the queries' expected results."""


def statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, select = parts
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


def cheapest_edges(cte_name: str, table: str, condition: str = "length >= 0") -> str:
    """Build a CTE of the minimum-length edge per pair, from rows with non-null endpoints that match ``condition``."""
    return f"""{cte_name} AS (
        SELECT edge_1, edge_2, min(length) AS length FROM {table}
        WHERE edge_1 IS NOT NULL AND edge_2 IS NOT NULL AND {condition} GROUP BY ALL)"""


def closure(
    cte_name: str,
    edge_table: str,
    start: str = "true",
    step: str = "true",
    per_file: bool = False,
) -> str:
    """Build a recursive CTE of shortest distances and hop counts over ``edge_table``.

    ``start`` filters the initial edges. ``step`` filters the recursive term and can reference
    path ``p`` and edge ``x``.
    """
    file_key, qualified_file_key = (
        ("file_name, ", "p.file_name, ") if per_file else ("", "")
    )
    file_condition = "AND {}.file_name = p.file_name" if per_file else ""
    return f"""{cte_name}({file_key}edge_1, edge_2, length, hops) USING KEY ({file_key}edge_1, edge_2) AS (
        SELECT {file_key}edge_1, edge_2, length, 1::BIGINT FROM {edge_table} WHERE {start}
        UNION ALL
        SELECT {qualified_file_key}p.edge_1, x.edge_2, min(p.length + x.length), min(p.hops) + 1
        FROM {cte_name} p
        JOIN {edge_table} x ON x.edge_1 = p.edge_2 {file_condition.format("x")}
        LEFT JOIN recurring.{cte_name} r ON r.edge_1 = p.edge_1 AND r.edge_2 = x.edge_2 {file_condition.format("r")}
        WHERE (r.length IS NULL OR p.length + x.length < r.length) AND {step}
        GROUP BY {qualified_file_key}p.edge_1, x.edge_2)"""


def ends(cte_name: str, edge_table: str) -> str:
    """Build a CTE of the distinct vertices in ``edge_table``."""
    return f"{cte_name} AS (SELECT DISTINCT unnest([edge_1, edge_2]) AS vertex FROM {edge_table})"


def vertex_set(set_name: str) -> str:
    return f"(SELECT vertex FROM vertex_sets WHERE set_name = '{set_name}')"


EDGES = cheapest_edges("e", "graph_edges")
SIGNED_EDGES = cheapest_edges("e", "graph_edges", "length IS NOT NULL")
NETWORK = cheapest_edges("e", "network_edges")
DISTANCES = closure("d", "e")
VERTICES = ends("v", "e")
TRIPS = "t AS (SELECT DISTINCT * FROM trips)"
REQUESTS = "q AS (SELECT DISTINCT * FROM route_requests)"

VALID_UPDATES = """valid_updates AS (
    SELECT edge_1, edge_2, CASE WHEN change_kind = 'put' THEN length END AS length, changed_at, update_id
    FROM edge_updates
    WHERE edge_1 IS NOT NULL AND edge_2 IS NOT NULL AND changed_at IS NOT NULL
      AND (change_kind = 'remove' OR (change_kind = 'put' AND length >= 0)))"""
LAST_UPDATES = f"""{VALID_UPDATES},
last_updates AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY edge_1, edge_2 ORDER BY changed_at DESC, update_id DESC) = 1)"""
UPDATED_EDGES = f"""{LAST_UPDATES},
updated AS (SELECT * FROM (
    SELECT edge_1, edge_2, length, update_id FROM last_updates WHERE length IS NOT NULL
    UNION ALL
    SELECT edge_1, edge_2, length, NULL FROM e ANTI JOIN last_updates USING (edge_1, edge_2)))"""
OFFERS = cheapest_edges("offers", "edge_updates", "change_kind = 'put' AND length >= 0")

CSV_GRAPHS = """graphs AS (
    SELECT file_name FROM csv_lines WHERE ends_with(file_name, '.csv')
    GROUP BY ALL HAVING arg_min(line_text, line_no) = 'edge_1,edge_2,length'),
parsed AS (
    SELECT file_name, try_cast(split_part(line_text, ',', 1) AS BIGINT) AS edge_1,
           try_cast(split_part(line_text, ',', 2) AS BIGINT) AS edge_2,
           try_cast(split_part(line_text, ',', 3) AS BIGINT) AS length
    FROM csv_lines SEMI JOIN graphs USING (file_name)
    WHERE regexp_full_match(line_text, '[0-9]{1,18},[0-9]{1,18},[0-9]{1,18}'))"""
LIST_GRAPHS = """parsed AS (
    SELECT file_name, try_cast(split_part(line_text, ' ', 1) AS BIGINT) AS edge_1,
           try_cast(split_part(line_text, ' ', 2) AS BIGINT) AS edge_2, 1::BIGINT AS length
    FROM list_lines WHERE regexp_full_match(line_text, '[0-9]{1,18} [0-9]{1,18}'))"""
FILE_EDGES = "e AS (SELECT file_name, edge_1, edge_2, min(length) AS length FROM parsed GROUP BY ALL)"
FILE_DISTANCES = closure("d", "e", per_file=True)
