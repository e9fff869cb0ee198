"""What the graph queries compute with their default arguments, as DuckDB SQL. The tests compare the two."""

_NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

AIRPORT_NODES_LOAD = rf"""
SELECT iata, nullif(airport_name, '\N') AS airport_name, nullif(city, '\N') AS city, nullif(country, '\N') AS country,
       CASE WHEN regexp_full_match(lat, {_NUMBER_PATTERN}) THEN TRY_CAST(lat AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(lon, {_NUMBER_PATTERN}) THEN TRY_CAST(lon AS DOUBLE) END AS lon
FROM airports
WHERE length(iata) = 3
QUALIFY line_no = max(line_no) OVER (PARTITION BY iata)
"""

AIRLINE_NODES_LOAD = rf"""
WITH split AS (
    SELECT line_no,
           [nullif(nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''), '\N')
            FOR f IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)] AS fields
    FROM airline_lines
    WHERE regexp_full_match(',' || line, '(,({_CSV_FIELD_PATTERN}))+')
)
SELECT fields[4] AS iata, fields[2] AS airline_name, fields[7] AS country, fields[8] = 'Y' AS active
FROM split
WHERE length(fields[4]) = 2
QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[4])
"""

ROUTE_GRAPH_LOAD = """
WITH codes AS (SELECT iata FROM airports WHERE length(iata) = 3)
SELECT src_iata, dst_iata, airline,
       CASE WHEN regexp_full_match(stops, '[0-9]{1,9}') THEN TRY_CAST(stops AS INTEGER) END AS stops
FROM routes
WHERE src_iata IN (FROM codes) AND dst_iata IN (FROM codes) AND airline IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY src_iata, dst_iata, airline)
"""

_GRAPH_CTES = f"""
nodes AS ({AIRPORT_NODES_LOAD}),
edges AS ({ROUTE_GRAPH_LOAD}),
pairs AS (SELECT src_iata, dst_iata, count(*) AS airlines FROM edges GROUP BY ALL),
degrees AS (SELECT src_iata AS iata, count(*) AS out_degree FROM edges GROUP BY ALL)"""

CONNECTED_PAIRS = f"WITH {_GRAPH_CTES} SELECT * FROM pairs"

UNRESOLVED_ROUTES = """
WITH codes AS (SELECT iata FROM airports WHERE length(iata) = 3),
marked AS (
    SELECT *, (src_iata IN (FROM codes)) IS NOT TRUE AS no_src, (dst_iata IN (FROM codes)) IS NOT TRUE AS no_dst
    FROM routes
)
SELECT line_no, airline, src_iata, dst_iata,
       CASE WHEN no_src AND no_dst THEN 'both_ends' WHEN no_src THEN 'source' WHEN no_dst THEN 'destination'
            ELSE 'no_airline' END AS reason
FROM marked
WHERE no_src OR no_dst OR airline IS NULL
"""

DIRECT_DESTINATIONS = f"""
WITH {_GRAPH_CTES}
SELECT iata, city, country FROM nodes JOIN pairs ON dst_iata = iata WHERE src_iata = 'LIS'
"""

ONE_CONNECTION_DESTINATIONS = f"""
WITH {_GRAPH_CTES},
direct AS (SELECT dst_iata FROM pairs WHERE src_iata = 'LIS')
SELECT CAST(row_number() OVER (ORDER BY country NULLS LAST, city NULLS LAST, iata) AS INTEGER) AS place,
       iata, city, country
FROM nodes
WHERE iata IN (SELECT dst_iata FROM pairs WHERE src_iata IN (FROM direct))
  AND iata NOT IN (FROM direct) AND iata <> 'LIS'
QUALIFY place <= 50
"""

TWO_HOP_REACH = f"""
WITH {_GRAPH_CTES}
SELECT iata, count(DISTINCT a.dst_iata) AS direct, count(DISTINCT b.dst_iata) AS two_hop
FROM nodes LEFT JOIN pairs AS a ON a.src_iata = iata LEFT JOIN pairs AS b ON b.src_iata = a.dst_iata
GROUP BY iata
"""

SAME_CARRIER_CONNECTIONS = f"""
WITH {_GRAPH_CTES}
SELECT a.src_iata AS iata, count(DISTINCT b.dst_iata) AS any_carrier,
       count(DISTINCT b.dst_iata) FILTER (a.airline = b.airline) AS same_carrier
FROM edges AS a JOIN edges AS b ON b.src_iata = a.dst_iata
WHERE a.src_iata <> a.dst_iata AND b.src_iata <> b.dst_iata AND b.dst_iata <> a.src_iata
GROUP BY a.src_iata
"""

TOP_AIRPORTS_BY_DEGREE = f"""
WITH {_GRAPH_CTES}
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, iata) AS INTEGER) AS place, iata, city, out_degree
FROM degrees JOIN nodes USING (iata)
QUALIFY place <= 20
"""

AIRPORT_RANK_WRITE_BACK = f"""
WITH RECURSIVE {_GRAPH_CTES},
shares AS MATERIALIZED (
    SELECT src_iata, dst_iata, airlines / out_degree AS share FROM pairs JOIN degrees ON iata = src_iata
    UNION ALL
    SELECT iata, iata, 0 FROM nodes
),
scores(iteration, iata, pagerank) AS (
    SELECT 0, iata, CAST(0.15 AS DOUBLE) FROM nodes
    UNION ALL
    SELECT iteration + 1, dst_iata, 0.15 + 0.85 * sum(pagerank * share)
    FROM scores JOIN shares ON src_iata = iata
    WHERE iteration < 20
    GROUP BY iteration, dst_iata
)
SELECT iata, city, country, pagerank FROM nodes JOIN scores USING (iata) WHERE iteration = 20
"""

TOP_AIRPORTS_BY_PAGERANK = f"""
SELECT CAST(row_number() OVER (ORDER BY pagerank DESC, iata) AS INTEGER) AS place, iata, city, pagerank
FROM (SELECT iata, city, round(pagerank, 3) AS pagerank FROM ({AIRPORT_RANK_WRITE_BACK}))
QUALIFY place <= 20
"""

RANKING_DISAGREEMENT = f"""
WITH by_rank AS MATERIALIZED ({TOP_AIRPORTS_BY_PAGERANK}), by_degree AS MATERIALIZED ({TOP_AIRPORTS_BY_DEGREE})
SELECT iata, pagerank, by_rank.place AS pagerank_place, out_degree, by_degree.place AS degree_place
FROM by_rank FULL JOIN by_degree USING (iata)
"""
