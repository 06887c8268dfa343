"""Brute-force DuckDB reference SQL for some of the queries in :mod:`scorebox.llm.queries`."""

from __future__ import annotations


def _components_cte(table: str, key: str) -> str:
    """Build the connected-components CTE ``groups``, labelling each row with the lowest id reachable via ``links``."""
    return f"""
    reach AS (SELECT {key}, {key} AS other FROM {table}
              UNION SELECT {key}, b FROM reach JOIN links ON other = a),
    groups AS (SELECT {key}, min(other) AS component_id FROM reach GROUP BY ALL)"""


DUPLICATE_TEXTS = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
        FROM words WHERE len(w) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (s)
        GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))),
    {_components_cte("documents", "doc_id")}
    SELECT doc_id, count(s) AS n_shingles, component_id FROM groups LEFT JOIN shingles USING (doc_id) GROUP BY ALL"""

_VALID_VECTORS_CTE = """
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x <> 0 FOR x IN embedding]))"""

EXACT_NEAREST_VECTORS = f"""
    WITH {_VALID_VECTORS_CTE},
    scored AS (
        SELECT q.vec_id AS query_id, x.vec_id, list_inner_product(q.v, x.v) AS score
        FROM usable q JOIN usable x ON q.vec_id <> x.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""

DUPLICATE_VECTORS = f"""
    WITH RECURSIVE {_VALID_VECTORS_CTE},
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
        WHERE a <> b AND list_cosine_similarity(x.v, y.v) >= 0.93),
    {_components_cte("embeddings", "vec_id")}
    SELECT vec_id, count(b) AS n_links, component_id, vec_id = component_id AS kept
    FROM groups LEFT JOIN links ON vec_id = a GROUP BY ALL"""

ONE_LINE_LICENSES = """
    SELECT doc_id, license FROM documents JOIN (VALUES
        ('Released under the MIT License', 'MIT'),
        ('Licensed under the Apache License, Version 2.0', 'Apache-2.0'),
        ('licensed under the GNU General Public License, version 3', 'GPL-3.0'),
        ('Licensed under CC BY-NC 4.0', 'CC-BY-NC-4.0'),
        ('All rights reserved', 'All-Rights-Reserved')) notices(notice, license) ON contains(text, notice)"""
