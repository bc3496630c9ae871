"""Reference SQL (DuckDB dialect) stating what the jobs return, over the source tables.

Each constant is one self-contained query over views named ``stock_lines``, ``stock_files``,
``sheet_rows`` and ``column_notes``; the tests run them in DuckDB and compare the Spark jobs
with them. They are written for clarity, not speed.
"""

from stockroom import config
from stockroom.functions.numbers import NUMBER_PATTERN
from stockroom.functions.text import WHITESPACE, WHITESPACE_CHARS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return ", ".join(_q(v) for v in values)


def trim_ws(x: str) -> str:
    return f"trim({x}, {_q(WHITESPACE_CHARS)})"


def num(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_full_match({t}, {_q(NUMBER_PATTERN[1:-1])}) THEN TRY_CAST({t} AS DOUBLE) END)"


def code(x: str) -> str:
    return f"nullif(regexp_replace(upper({x}), '[^A-Z0-9]', '', 'g'), {_q(config.MISSING_CODE)})"


def label(x: str) -> str:
    return f"upper({trim_ws(x)})"


def unit(x: str) -> str:
    u = label(x)
    return f"(CASE WHEN {u} IS NULL OR {u} IN ({_list(config.UNKNOWN_UNITS)}) THEN {_q(config.DEFAULT_UNIT)} ELSE {u} END)"


def qty(x: str) -> str:
    n = num(x)
    return f"coalesce(CASE WHEN {n} < 0 THEN 0.0 ELSE {n} END, 0.0)"


MONTHS_VALUES = "(VALUES " + ", ".join(f"({_q(m)}, {i})" for i, m in enumerate(config.MONTHS, 1)) + ") AS mo(mese, mese_n)"
MONTHS_LIST = _list(config.MONTHS)


def _UTC(x: str) -> str:
    """A timestamp as plain UTC date-time, whatever the session time zone."""
    return f"CAST(({x}) AT TIME ZONE 'UTC' AS TIMESTAMP)"


def ordinal(x: str) -> str:
    return f"CAST(nullif(list_position([{MONTHS_LIST}], {x}), 0) AS INTEGER)"


CLEAN_STOCK_TABLE = f"""
SELECT line_id, file_id, code, description, uom, stock, real, outgoing, mese_rif FROM (
  SELECT *, row_number() OVER (PARTITION BY code, description, mese_rif ORDER BY line_id) AS rn FROM (
    SELECT line_id, file_id, {code('code')} AS code, description, {unit('uom')} AS uom,
           {qty('stock')} AS stock, {qty('real')} AS real, {qty('outgoing')} AS outgoing, mese_rif
    FROM stock_lines))
WHERE rn = 1
"""

_CLEAN = f"clean AS ({CLEAN_STOCK_TABLE})"
_KCLEAN = "kclean AS (SELECT line_id, file_id, nullif(code, '') AS code, description, uom, stock, real, outgoing, mese_rif FROM clean)"
_MEASURES = f"""measures AS (
  SELECT line_id, file_id, code, {label('mese_rif')} AS mese_rif, {ordinal(label('mese_rif'))} AS mese_n,
         (stock + real) / 2 AS stock_avg, outgoing AS consumo
  FROM kclean WHERE {label('mese_rif')} IN ({MONTHS_LIST}))"""
_KPI_BASE = f"WITH {_CLEAN}, {_KCLEAN}, {_MEASURES}"


def _percent(part: str, total: str) -> str:
    return f"round_even(CAST({part} AS DOUBLE) * 10000 / {total}, 0) / 100"


def _qa_counts(source: str, keys: str, by: str = "") -> str:
    """Eight quality counts over ``source`` grouped by ``by``; text quantities are parsed."""
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    parts = []
    for q in config.QUANTITIES:
        n = num(f"CAST({q} AS VARCHAR)")
        parts.append(f"CAST(count(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS null_{q}")
        parts.append(f"CAST(count(*) FILTER (WHERE {n} < 0) AS BIGINT) AS neg_{q}")
    return (
        f"SELECT {sel}CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DISTINCT ({keys})) AS BIGINT) AS dups, "
        f"{', '.join(parts)} FROM {source} {group}"
    )


_METRICS = ["rows", "dups", "null_stock", "neg_stock", "null_real", "neg_real", "null_outgoing", "neg_outgoing"]


def _long(rel: str, value: str) -> str:
    return " UNION ALL ".join(f"SELECT {_q(m)} AS metric, {m} AS {value} FROM {rel}" for m in _METRICS)


QUALITY_REPORT = f"""
WITH {_CLEAN},
b AS ({_qa_counts('stock_lines', 'code, description, mese_rif')}),
a AS ({_qa_counts('clean', 'code, description, mese_rif')}),
bl AS ({_long('b', 'before')}), al AS ({_long('a', 'after')})
SELECT bl.metric, bl.before, al.after, al.after - bl.before AS delta FROM bl JOIN al USING (metric)
"""

QA_SUMMARY_SAVED_LAYOUT = f"""
WITH {_CLEAN},
b AS ({_qa_counts('stock_lines', 'code, description, mese_rif')}),
a AS ({_qa_counts('clean', 'code, description, mese_rif')}),
bl AS ({_long('b', 'v')}), al AS ({_long('a', 'v')}),
ranked AS (SELECT metric, CAST(row_number() OVER (ORDER BY metric COLLATE C) AS INTEGER) AS r FROM al)
SELECT r AS line, metric, CAST(NULL AS BIGINT) AS before, v AS after, v AS delta FROM al JOIN ranked USING (metric)
UNION ALL
SELECT r + 8, metric, v, CAST(NULL AS BIGINT), -v FROM bl JOIN ranked USING (metric)
"""

QA_METRICS_BY_FILE = _qa_counts("stock_lines", "code, description, mese_rif", "file_id")

KEY_DUPLICATES_BY_MONTH = f"""
SELECT mese_rif, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (code, description)) AS BIGINT) AS keys,
       CAST(count(*) - count(DISTINCT (code, description)) AS BIGINT) AS dups
FROM stock_lines GROUP BY mese_rif
"""

REPEATED_LINE_DELIVERIES = """
SELECT line_id, min(file_id) AS file_id, CAST(count(*) AS BIGINT) AS copies FROM stock_lines
GROUP BY line_id HAVING count(*) > 1
"""

MONTH_COVERAGE = f"""
WITH {_CLEAN}
SELECT mo.mese, CAST(mo.mese_n AS INTEGER) AS mese_n, c.righe, c.codici_unici FROM {MONTHS_VALUES}
LEFT JOIN (SELECT mese_rif, CAST(count(*) AS BIGINT) AS righe, CAST(count(DISTINCT code) AS BIGINT) AS codici_unici
           FROM clean GROUP BY mese_rif) c ON c.mese_rif = mo.mese
"""

NULL_COUNTS_CLEAN = f"WITH {_CLEAN} " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, {_q(c)} AS colonna, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM clean"
    for i, c in enumerate(config.STANDARD_COLUMNS, 1)
)

CLEAN_PREVIEW = f"""
WITH {_CLEAN}
SELECT line_id, code, description, uom, stock, real, outgoing, mese_rif FROM clean ORDER BY line_id LIMIT {config.PREVIEW_ROWS}
"""

DEDUP_DROPPED_ROWS = f"""
SELECT line_id, kept_line_id, code, description, mese_rif FROM (
  SELECT line_id, {code('code')} AS code, description, mese_rif,
         row_number() OVER w AS rn, first_value(line_id) OVER w AS kept_line_id
  FROM stock_lines
  WINDOW w AS (PARTITION BY {code('code')}, description, mese_rif ORDER BY line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE rn > 1
"""

PARSE_QUANTITIES = f"""
SELECT DISTINCT line_id, {num('stock')} AS stock_num, {num('real')} AS real_num, {num('outgoing')} AS outgoing_num
FROM stock_lines
"""

NORMALIZE_ITEM_CODES = f"""
SELECT code AS raw_code, {code('code')} AS code, CAST(count(*) AS BIGINT) AS lines FROM stock_lines GROUP BY 1
"""

NORMALIZE_UNITS = f"""
SELECT uom AS raw_uom, {unit('uom')} AS unit, CAST(count(*) AS BIGINT) AS lines FROM stock_lines GROUP BY 1
"""

NORMALIZE_PERIOD_LABELS = f"""
SELECT mese_rif AS raw_label, {label('mese_rif')} AS month,
       coalesce({label('mese_rif')} IN ({MONTHS_LIST}), false) AS reported,
       {ordinal(label('mese_rif'))} AS mese_n, CAST(count(*) AS BIGINT) AS lines
FROM stock_lines GROUP BY 1
"""

CODE_SPELLING_VARIANTS = f"""
SELECT code, list_sort(list(raw_code)) AS spellings, CAST(count(*) AS BIGINT) AS n_spellings,
       CAST(sum(lines) AS BIGINT) AS lines
FROM (SELECT code AS raw_code, {code('code')} AS code, count(*) AS lines FROM stock_lines GROUP BY 1)
WHERE code IS NOT NULL GROUP BY code
"""

UNIT_VALUE_COUNTS = f"""
WITH {_CLEAN}
SELECT uom, n, CAST(row_number() OVER (ORDER BY n DESC, uom COLLATE C) AS INTEGER) AS rank
FROM (SELECT uom, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY uom)
"""

LINE_MEASURES = f"{_KPI_BASE} SELECT line_id, code, mese_rif, mese_n, stock_avg, consumo FROM measures"

_MONTHLY = f"""monthly AS (
  SELECT mese_rif, mese_n, sum(consumo) AS consumo_tot, avg(stock_avg) AS stock_med FROM measures GROUP BY mese_rif, mese_n),
turn AS (
  SELECT *, CASE WHEN stock_med > 0 THEN consumo_tot / stock_med ELSE 0.0 END AS turnover_m FROM monthly),
turn_a AS (SELECT *, turnover_m * 12 AS turnover_annuo FROM turn),
turn_d AS (SELECT *, CASE WHEN turnover_annuo > 0 THEN 365.0 / turnover_annuo END AS "DIO" FROM turn_a)"""

KPI_REPORT = f"""{_KPI_BASE}, {_MONTHLY}
SELECT mese_rif, CAST(mese_n AS INTEGER) AS mese_n, consumo_tot, stock_med, turnover_m, turnover_annuo, "DIO" FROM turn_d
"""

MONTHLY_TURNOVER = f"""{_KPI_BASE}, {_MONTHLY}
SELECT mese_rif, CAST(mese_n AS INTEGER) AS mese_n, consumo_tot, stock_med, turnover_m, turnover_annuo FROM turn_d
"""

MONTHLY_DIO = f"""{_KPI_BASE}, {_MONTHLY}
SELECT mese_rif, CAST(mese_n AS INTEGER) AS mese_n, "DIO" FROM turn_d
"""

PERIOD_TURNOVER = f"""{_KPI_BASE}
SELECT consumo_totale, stock_med_periodo, months,
       CASE WHEN stock_med_periodo > 0 THEN (consumo_totale / stock_med_periodo) * (12.0 / months) ELSE 0.0 END
         AS turnover_periodo_annuo
FROM (SELECT sum(consumo) AS consumo_totale, avg(stock_avg) AS stock_med_periodo,
             CAST(count(DISTINCT mese_rif) AS BIGINT) AS months FROM measures)
"""

MEAN_DIO = f"""{_KPI_BASE}, {_MONTHLY}
SELECT avg("DIO") AS "DIO_medio", CAST(count("DIO") AS BIGINT) AS months_used FROM turn_d
"""

_ITEMS = """items AS (
  SELECT code, CAST(count(*) AS BIGINT) AS lines, avg(consumo) AS domanda_media, avg(stock_avg) AS giacenza_media
  FROM measures WHERE code IS NOT NULL GROUP BY code),
thr AS (SELECT *, domanda_media * 0.5 AS safety, domanda_media * 1.5 AS target FROM items),
cls AS (SELECT *, CASE WHEN giacenza_media < safety THEN 'SOTTO-SCORTA'
                       WHEN giacenza_media > target THEN 'OVERSTOCK' ELSE 'SCORTA OTTIMALE' END AS classe FROM thr),
rot AS (SELECT *, CASE WHEN giacenza_media > 0 THEN domanda_media / giacenza_media ELSE 0.0 END AS tasso_mensile FROM items),
rotc AS (SELECT *, CASE WHEN tasso_mensile = 0 THEN 'NULLA' WHEN tasso_mensile > 0 AND tasso_mensile <= 0.2 THEN 'BASSA'
                        WHEN tasso_mensile > 1 THEN 'ALTA' ELSE 'MEDIA' END AS classe_rot FROM rot)"""

ITEM_DEMAND = f"{_KPI_BASE}, {_ITEMS} SELECT code, lines, domanda_media, giacenza_media, safety, target FROM thr"
ITEM_STOCK_CLASS = f"{_KPI_BASE}, {_ITEMS} SELECT code, giacenza_media, safety, target, classe FROM cls"
STOCK_CLASS_DISTRIBUTION = f"""{_KPI_BASE}, {_ITEMS}
SELECT classe, n AS conteggio, {_percent('n', 'sum(n) OVER ()')} AS percentuale
FROM (SELECT classe, CAST(count(*) AS BIGINT) AS n FROM cls GROUP BY classe)
"""
ITEM_ROTATION_CLASS = f"{_KPI_BASE}, {_ITEMS} SELECT code, domanda_media, giacenza_media, tasso_mensile, classe_rot FROM rotc"
ROTATION_CLASS_DISTRIBUTION = f"""{_KPI_BASE}, {_ITEMS},
counts AS (SELECT classe_rot, count(*) AS n FROM rotc GROUP BY classe_rot),
total AS (SELECT count(*) AS t FROM rotc)
SELECT d.classe_rot, CAST(d.ordine AS INTEGER) AS ordine, CAST(coalesce(c.n, 0) AS BIGINT) AS conteggio,
       CASE WHEN t > 0 THEN {_percent('coalesce(c.n, 0)', 't')} END AS percentuale
FROM (VALUES ('ALTA', 1), ('MEDIA', 2), ('BASSA', 3), ('NULLA', 4)) AS d(classe_rot, ordine)
LEFT JOIN counts c USING (classe_rot), total
"""

_SITE_MEASURES = f"""smeasures AS (SELECT f.site, m.* FROM measures m LEFT JOIN stock_files f USING (file_id))"""

SITE_MONTHLY_TURNOVER = f"""{_KPI_BASE}, {_SITE_MEASURES},
monthly AS (SELECT site, mese_rif, mese_n, sum(consumo) AS consumo_tot, avg(stock_avg) AS stock_med
            FROM smeasures GROUP BY site, mese_rif, mese_n),
turn AS (SELECT *, CASE WHEN stock_med > 0 THEN consumo_tot / stock_med ELSE 0.0 END AS turnover_m FROM monthly)
SELECT site, mese_rif, CAST(mese_n AS INTEGER) AS mese_n, consumo_tot, stock_med, turnover_m, turnover_m * 12 AS turnover_annuo,
       CASE WHEN turnover_m * 12 > 0 THEN 365.0 / (turnover_m * 12) END AS "DIO"
FROM turn
"""

SITE_STOCK_CLASS_DISTRIBUTION = f"""{_KPI_BASE}, {_SITE_MEASURES},
items AS (SELECT site, code, avg(consumo) AS d, avg(stock_avg) AS g FROM smeasures WHERE code IS NOT NULL GROUP BY site, code),
cls AS (SELECT site, CASE WHEN g < d * 0.5 THEN 'SOTTO-SCORTA' WHEN g > d * 1.5 THEN 'OVERSTOCK' ELSE 'SCORTA OTTIMALE' END AS classe
        FROM items),
counts AS (SELECT site, classe, CAST(count(*) AS BIGINT) AS n FROM cls GROUP BY site, classe)
SELECT site, classe, n AS conteggio, {_percent('n', 'sum(n) OVER (PARTITION BY site)')} AS percentuale FROM counts
"""

SITE_QUALITY_SCORECARD = f"""
WITH {_CLEAN},
sl AS (SELECT f.site, l.* FROM stock_lines l LEFT JOIN stock_files f USING (file_id)),
q AS ({_qa_counts('sl', 'code, description, mese_rif', 'site')}),
c AS (SELECT f.site, CAST(count(*) AS BIGINT) AS clean_rows FROM clean LEFT JOIN stock_files f USING (file_id) GROUP BY f.site)
SELECT q.*, coalesce(c.clean_rows, 0) AS clean_rows FROM q LEFT JOIN c ON q.site IS NOT DISTINCT FROM c.site
"""

SITE_MONTH_COVERAGE = f"""
WITH {_CLEAN},
sc AS (SELECT f.site, c.* FROM clean c LEFT JOIN stock_files f USING (file_id)),
sites AS (SELECT DISTINCT site FROM sc),
agg AS (SELECT site, mese_rif, CAST(count(*) AS BIGINT) AS righe, CAST(count(DISTINCT code) AS BIGINT) AS codici_unici
        FROM sc GROUP BY site, mese_rif)
SELECT s.site, mo.mese, CAST(mo.mese_n AS INTEGER) AS mese_n, coalesce(a.righe, 0) AS righe,
       coalesce(a.codici_unici, 0) AS codici_unici
FROM sites s CROSS JOIN {MONTHS_VALUES}
LEFT JOIN agg a ON a.site IS NOT DISTINCT FROM s.site AND a.mese_rif = mo.mese
"""

_FILE_STEM = "regexp_replace(file_name, '\\.[^.]*$', '')"

ROWS_PER_FILE = f"""
SELECT f.file_id, f.site, f.stage, f.file_name, {_UTC("f.received_at")} AS received_at,
       CAST(coalesce(CASE WHEN f.stage = 'export' THEN l.n ELSE s.n END, 0) AS BIGINT) AS rows
FROM stock_files f
LEFT JOIN (SELECT file_id, count(*) AS n FROM stock_lines GROUP BY file_id) l USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM sheet_rows GROUP BY file_id) s USING (file_id)
"""

MISSING_MONTH_FILES = f"""
WITH fm AS (SELECT site, stage, {label('period')} AS m FROM stock_files),
sites AS (SELECT DISTINCT site FROM stock_files)
SELECT s.site, mo.mese AS mese_rif, CAST(mo.mese_n AS INTEGER) AS mese_n
FROM sites s CROSS JOIN {MONTHS_VALUES}
WHERE NOT EXISTS (SELECT 1 FROM fm WHERE fm.site = s.site AND fm.m = mo.mese AND fm.stage IN ('export', 'prepared'))
"""

REPEATED_MONTH_FILES = f"""
SELECT site, month, stage, CAST(count(*) AS BIGINT) AS files, list(file_id ORDER BY received_at, file_id) AS file_ids,
       {_UTC("min(received_at)")} AS first_received, {_UTC("max(received_at)")} AS last_received
FROM (SELECT *, {label('period')} AS month FROM stock_files WHERE stage IN ('export', 'prepared'))
WHERE month IS NOT NULL GROUP BY site, month, stage HAVING count(*) >= 2
"""

FILE_DEDUP_LOSS = f"""
WITH {_CLEAN}
SELECT f.file_id, f.site, {_UTC("f.received_at")} AS received_at, CAST(coalesce(l.n, 0) AS BIGINT) AS lines, CAST(coalesce(c.n, 0) AS BIGINT) AS kept,
       CAST(coalesce(l.n, 0) - coalesce(c.n, 0) AS BIGINT) AS dropped
FROM stock_files f
LEFT JOIN (SELECT file_id, count(*) AS n FROM stock_lines GROUP BY file_id) l USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM clean GROUP BY file_id) c USING (file_id)
WHERE f.stage = 'export'
"""

SHEET_LAYOUTS = """
SELECT headers, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT site) AS BIGINT) AS sites,
       list_sort(list(DISTINCT stage)) AS stages
FROM stock_files WHERE stage IN ('original', 'prepared') GROUP BY headers
"""

_ALIASES = "(VALUES " + ", ".join(
    f"({_q(t)}, {_q(a)}, {p})" for t in config.SHEET_TARGETS for p, a in enumerate(config.HEADER_ALIASES[t], 1)
) + ") AS al(target, alias, prio)"
_TARGETS = "(VALUES " + ", ".join(f"({_q(t)}, {i})" for i, t in enumerate(config.SHEET_TARGETS, 1)) + ") AS tg(target, t_ord)"

_RESOLVE = f"""sheetf AS (SELECT * FROM stock_files WHERE stage IN ('original', 'prepared')),
hdr AS (SELECT file_id, pos, header FROM (
          SELECT file_id, headers, generate_subscripts(headers, 1) AS pos, unnest(headers) AS header FROM sheetf)
        WHERE list_position(headers, header) = pos),
hnorm AS (SELECT file_id, pos, header, lower({trim_ws('header')}) AS norm FROM hdr),
names AS (SELECT file_id, norm, min(pos) AS first_pos, max(pos) AS last_pos FROM hnorm WHERE norm IS NOT NULL GROUP BY file_id, norm),
exact AS (SELECT file_id, target, arg_min(last_pos, prio) AS pos FROM names JOIN {_ALIASES} ON names.norm = al.alias
          GROUP BY file_id, target),
sub AS (SELECT file_id, target, arg_min(last_pos, first_pos) AS pos FROM names JOIN {_ALIASES} ON contains(names.norm, al.alias)
        GROUP BY file_id, target),
chosen AS (SELECT f.file_id, tg.target, CAST(coalesce(e.pos, s.pos) AS INTEGER) AS position
           FROM sheetf f CROSS JOIN {_TARGETS}
           LEFT JOIN exact e ON e.file_id = f.file_id AND e.target = tg.target
           LEFT JOIN sub s ON s.file_id = f.file_id AND s.target = tg.target)"""

RESOLVE_SHEET_HEADERS = f"""
WITH {_RESOLVE}
SELECT c.file_id, c.target, c.position, f.headers[c.position] AS header FROM chosen c JOIN sheetf f USING (file_id)
"""

_CONFORMED = f"""{_RESOLVE},
wide AS (SELECT file_id, {', '.join(f"max(position) FILTER (WHERE target = {_q(t)}) AS {t}_pos" for t in config.SHEET_TARGETS)}
         FROM chosen GROUP BY file_id),
conformed AS (
  SELECT r.file_id, r.row_no, {', '.join(f"r.cells[w.{t}_pos] AS {t}" for t in config.SHEET_TARGETS)}, f.period AS mese_rif
  FROM sheet_rows r JOIN sheetf f USING (file_id) JOIN wide w USING (file_id) WHERE f.stage = 'prepared')"""

CONFORM_SHEET_FILES = f"WITH {_CONFORMED} SELECT * FROM conformed"

_INTEGRATED = f"""integrated AS (
  SELECT 'export' AS source, l.file_id, l.row_no, l.code, l.description, l.uom, l.stock, l.real, l.outgoing, l.mese_rif,
         f.received_at
  FROM stock_lines l LEFT JOIN stock_files f USING (file_id)
  UNION ALL
  SELECT 'sheet', c.file_id, c.row_no, c.code, c.description, c.uom, c.stock, c.real, c.outgoing, c.mese_rif, f.received_at
  FROM conformed c LEFT JOIN stock_files f USING (file_id))"""

INTEGRATE_STOCK_SOURCES = f"WITH {_CONFORMED}, {_INTEGRATED} SELECT * REPLACE ({_UTC('received_at')} AS received_at) FROM integrated"

CLEAN_INTEGRATED_STOCK = f"""
WITH {_CONFORMED}, {_INTEGRATED}
SELECT source, file_id, row_no, code, description, uom, stock, real, outgoing, mese_rif FROM (
  SELECT *, row_number() OVER (PARTITION BY code, description, mese_rif ORDER BY received_at NULLS FIRST, file_id, row_no) AS rn FROM (
    SELECT source, file_id, row_no, {code('code')} AS code, description, {unit('uom')} AS uom,
           {qty('stock')} AS stock, {qty('real')} AS real, {qty('outgoing')} AS outgoing, mese_rif, received_at
    FROM integrated))
WHERE rn = 1
"""

_CELLS = f"""sheetf AS (SELECT * FROM stock_files WHERE stage IN ('original', 'prepared')),
rows_ AS (SELECT r.* FROM sheet_rows r JOIN sheetf USING (file_id)),
cells AS (SELECT file_id, row_no, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell FROM rows_),
colstat AS (SELECT file_id, position, count(cell) AS non_null, count(*) - count(cell) AS nulls,
                   count(*) FILTER (WHERE {num('cell')} < 0) AS negatives,
                   bool_and(cell IS NULL OR {num('cell')} IS NOT NULL) AS numeric
            FROM cells GROUP BY file_id, position),
rowstat AS (SELECT file_id, count(*) AS righe, count(*) - count(DISTINCT cells) AS duplicati FROM rows_ GROUP BY file_id),
filestat AS (SELECT f.file_id, f.stage, {_FILE_STEM} AS stem,
                    CAST(coalesce(r.righe, 0) AS BIGINT) AS righe,
                    CAST(coalesce((SELECT sum(nulls) FROM colstat c WHERE c.file_id = f.file_id), 0) AS BIGINT) AS valori_nulli,
                    CAST(coalesce(r.duplicati, 0) AS BIGINT) AS duplicati,
                    CAST(coalesce((SELECT sum(negatives) FROM colstat c WHERE c.file_id = f.file_id AND c.numeric), 0) AS BIGINT)
                      AS negativi
             FROM sheetf f LEFT JOIN rowstat r USING (file_id))"""

SHEET_FILE_STATS = f"WITH {_CELLS} SELECT * FROM filestat"

NUMERIC_SHEET_COLUMNS = f"""
WITH {_CELLS},
hdr AS (SELECT file_id, generate_subscripts(headers, 1) AS position, unnest(headers) AS header FROM sheetf)
SELECT h.file_id, CAST(h.position AS INTEGER) AS position, h.header, CAST(coalesce(c.non_null, 0) AS BIGINT) AS non_null,
       coalesce(c.numeric, false) AS numeric
FROM hdr h LEFT JOIN colstat c ON c.file_id = h.file_id AND c.position = h.position
"""

_COMPARISON = """comparison AS (
  SELECT stem AS file,
  """ + ",\n  ".join(
    f"CAST(sum(CASE WHEN stage = {_q(st)} THEN {m} ELSE 0 END) AS BIGINT) AS {m}_{suf}"
    for suf, st in (("raw", config.ORIGINAL), ("clean", config.PREPARED))
    for m in ["righe", "valori_nulli", "duplicati", "negativi"]
) + "\n  FROM filestat GROUP BY stem)"

PRE_POST_COMPARISON = f"WITH {_CELLS}, {_COMPARISON} SELECT * FROM comparison"


def _profile_sql(source: str, columns: list[tuple[str, str]], top: str | None, domain: str | None) -> str:
    """Data dictionary over ``source``; ``columns`` is a list of (name, type label)."""
    def text(c: str, t: str) -> str:
        if t == "float":
            return f"replace(CAST(CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END AS VARCHAR), 'e', 'E')"
        return f"CAST({_UTC(c) if t == 'datetime' else c} AS VARCHAR)"

    vals = " UNION ALL ".join(
        f"SELECT {i} AS position, line_id, {text(c, t)} AS value FROM src" for i, (c, t) in enumerate(columns, 1)
    )
    tot = " UNION ALL ".join(
        f"SELECT {i} AS position, {_q(c)} AS column, {_q(t)} AS type, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_n, "
        f"count(*) AS rows, "
        + (f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max" if t in ("float", "integer") else
           "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max")
        + " FROM src"
        for i, (c, t) in enumerate(columns, 1)
    )
    names = [c for c, _ in columns]
    top_pos = names.index(top) + 1 if top in names else 0
    dom_pos = names.index(domain) + 1 if domain in names else 0
    return f"""src AS ({source}),
vals AS ({vals}),
freq AS (SELECT position, value, count(*) AS n, min(line_id) AS first FROM vals WHERE value IS NOT NULL GROUP BY position, value),
card AS (SELECT position, CAST(count(*) AS BIGINT) AS cardinality FROM freq GROUP BY position),
ex AS (SELECT position, string_agg(substr(value, 1, {config.EXAMPLE_WIDTH}), ', ' ORDER BY first, value) AS examples
       FROM (SELECT *, row_number() OVER (PARTITION BY position ORDER BY first, value) AS r FROM freq) WHERE r <= {config.EXAMPLES}
       GROUP BY position),
tv AS (SELECT {top_pos} AS position, string_agg(value, ', ' ORDER BY n DESC, value COLLATE C) AS top_values FROM (
         SELECT value, n FROM (SELECT upper(value) AS value, sum(n) AS n FROM freq WHERE position = {top_pos} GROUP BY 1)
         ORDER BY n DESC, value COLLATE C LIMIT {config.TOP_VALUES})),
dv AS (SELECT {dom_pos} AS position, string_agg(value, ', ' ORDER BY list_position([{MONTHS_LIST}], value)) AS domain_values
       FROM (SELECT DISTINCT upper(value) AS value FROM freq WHERE position = {dom_pos}) WHERE value IN ({MONTHS_LIST})),
tot AS ({tot})
SELECT CAST(tot.position AS INTEGER) AS position, tot.column, coalesce(n.description, '') AS description, tot.type,
       coalesce(n.unit, '') AS unit, coalesce(card.cardinality, 0) AS cardinality, tot.null_n,
       coalesce(round_even(CAST(tot.null_n AS DOUBLE) * 10000 / nullif(tot.rows, 0), 0) / 100, 0.0) AS null_pct,
       coalesce(ex.examples, '') AS examples, coalesce(n.rule, '') AS rule, '' AS note, tot.min, tot.max,
       tv.top_values, dv.domain_values
FROM tot LEFT JOIN card USING (position) LEFT JOIN ex USING (position) LEFT JOIN tv USING (position)
LEFT JOIN dv USING (position) LEFT JOIN column_notes n ON n.column_name = tot.column"""


_CLEAN_TYPES = [("code", "string"), ("description", "string"), ("uom", "string"), ("stock", "float"),
                ("real", "float"), ("outgoing", "float"), ("mese_rif", "string")]

DATA_DICTIONARY = f"WITH {_CLEAN}, {_KCLEAN}, " + _profile_sql("SELECT * FROM kclean", _CLEAN_TYPES, "uom", "mese_rif")

EXTENDED_DATA_DICTIONARY = f"WITH {_CLEAN}, {_KCLEAN}, " + _profile_sql(
    "SELECT k.*, f.site, f.file_name, f.received_at FROM kclean k LEFT JOIN stock_files f USING (file_id)",
    [*_CLEAN_TYPES, ("line_id", "integer"), ("file_id", "integer"), ("site", "string"), ("file_name", "string"), ("received_at", "datetime")],
    "uom",
    "mese_rif",
)

RAW_LINES_DICTIONARY = "WITH " + _profile_sql(
    "SELECT * FROM stock_lines",
    [("line_id", "integer"), ("file_id", "integer"), ("row_no", "integer"), ("code", "string"),
     ("description", "string"), ("uom", "string"), ("stock", "string"), ("real", "string"),
     ("outgoing", "string"), ("mese_rif", "string")],
    "uom",
    "mese_rif",
)

_DD = f"dd AS ({DATA_DICTIONARY})"

COLUMN_TYPES = "SELECT * FROM (VALUES " + ", ".join(
    f"(CAST({i} AS INTEGER), {_q(c)}, {_q(t)})" for i, (c, t) in enumerate(_CLEAN_TYPES, 1)
) + ") AS t(position, \"column\", type)"

COLUMN_CARDINALITY = f"WITH {_DD} SELECT position, \"column\", cardinality FROM dd"
COLUMN_NULL_PROFILE = f"WITH {_DD} SELECT position, \"column\", null_n, null_pct FROM dd"
COLUMN_RANGES = f"WITH {_DD} SELECT position, \"column\", min, max FROM dd"
COLUMN_EXAMPLES = f"WITH {_DD} SELECT position, \"column\", examples FROM dd WHERE type = 'string'"

UNIT_TOP_VALUES = f"""
WITH {_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY n DESC, value COLLATE C) AS INTEGER) AS rank, value, n FROM (
  SELECT upper(uom) AS value, CAST(count(*) AS BIGINT) AS n FROM clean WHERE uom IS NOT NULL GROUP BY 1
  ORDER BY n DESC, value COLLATE C LIMIT {config.TOP_VALUES})
"""

MONTH_DOMAIN_VALUES = f"""
WITH {_CLEAN}
SELECT mo.mese, CAST(mo.mese_n AS INTEGER) AS mese_n, CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) > 0 AS occurs
FROM {MONTHS_VALUES} LEFT JOIN (SELECT upper(mese_rif) AS v, count(*) AS n FROM clean GROUP BY 1) c ON c.v = mo.mese
"""

_CHART = f"""{_CELLS}, {_COMPARISON}, {_CLEAN}, {_KCLEAN}, {_MEASURES}, {_MONTHLY}, {_ITEMS},
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY file COLLATE C) AS INTEGER) AS x_ord FROM comparison),
sdist AS (SELECT classe, count(*) AS n FROM cls GROUP BY classe),
rdist AS (SELECT d.classe_rot, d.ordine, coalesce(c.n, 0) AS n
          FROM (VALUES ('ALTA', 1), ('MEDIA', 2), ('BASSA', 3), ('NULLA', 4)) AS d(classe_rot, ordine)
          LEFT JOIN (SELECT classe_rot, count(*) AS n FROM rotc GROUP BY 1) c USING (classe_rot))"""

CHART_SERIES = f"""
WITH {_CHART}
SELECT 'rows' AS chart, 'raw' AS series, file AS x, x_ord, CAST(righe_raw AS DOUBLE) AS y FROM ranked
UNION ALL SELECT 'rows', 'clean', file, x_ord, CAST(righe_clean AS DOUBLE) FROM ranked
UNION ALL SELECT 'nulls', 'raw', file, x_ord, CAST(valori_nulli_raw AS DOUBLE) FROM ranked
UNION ALL SELECT 'nulls', 'clean', file, x_ord, CAST(valori_nulli_clean AS DOUBLE) FROM ranked
UNION ALL SELECT 'dups_negs', 'duplicati_raw', file, x_ord, CAST(duplicati_raw AS DOUBLE) FROM ranked
UNION ALL SELECT 'dups_negs', 'duplicati_clean', file, x_ord, CAST(duplicati_clean AS DOUBLE) FROM ranked
UNION ALL SELECT 'dups_negs', 'negativi_raw', file, x_ord, CAST(negativi_raw AS DOUBLE) FROM ranked
UNION ALL SELECT 'dups_negs', 'negativi_clean', file, x_ord, CAST(negativi_clean AS DOUBLE) FROM ranked
UNION ALL SELECT 'turnover', 'turnover_annuo', mese_rif, CAST(mese_n AS INTEGER), turnover_annuo FROM turn_d
UNION ALL SELECT 'dio', 'DIO', mese_rif, CAST(mese_n AS INTEGER), "DIO" FROM turn_d WHERE "DIO" IS NOT NULL
UNION ALL SELECT 'stock_class', 'conteggio', classe,
                 CAST(row_number() OVER (ORDER BY n DESC, classe COLLATE C) AS INTEGER), CAST(n AS DOUBLE) FROM sdist
UNION ALL SELECT 'rotation_class', 'conteggio', classe_rot, CAST(ordine AS INTEGER), CAST(n AS DOUBLE) FROM rdist
"""

INVENTORY_ACCURACY = f"""
WITH {_CLEAN},
sc AS (SELECT f.site, c.*, {label('c.mese_rif')} AS m FROM clean c LEFT JOIN stock_files f USING (file_id))
SELECT site, m AS mese_rif, {ordinal('m')} AS mese_n, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE real = stock) AS BIGINT) AS matched, sum(stock) AS book_stock,
       sum(real) AS counted_stock, sum(stock) - sum(real) AS gap,
       {_percent('count(*) FILTER (WHERE real = stock)', 'count(*)')} AS accuracy_pct
FROM sc WHERE m IN ({MONTHS_LIST}) GROUP BY site, m
"""

IGNORED_CORRECTIONS = f"""
WITH cl AS (
  SELECT line_id, file_id, {code('code')} AS code, description, mese_rif,
         {qty('stock')} AS stock, {qty('real')} AS real, {qty('outgoing')} AS outgoing FROM stock_lines),
w AS (
  SELECT *, first_value(line_id) OVER k AS kept_line_id, first_value(file_id) OVER k AS kept_file_id,
         first_value(stock) OVER k AS kept_stock, first_value(real) OVER k AS kept_real,
         first_value(outgoing) OVER k AS kept_outgoing
  FROM cl WINDOW k AS (PARTITION BY code, description, mese_rif ORDER BY line_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT DISTINCT line_id, w.file_id, kept_line_id, kept_file_id, code, description, mese_rif, stock, real, outgoing,
       kept_stock, kept_real, kept_outgoing
FROM w JOIN stock_files f ON f.file_id = w.file_id JOIN stock_files k ON k.file_id = kept_file_id AND k.site = f.site
WHERE line_id <> kept_line_id AND w.file_id <> kept_file_id
  AND (stock <> kept_stock OR real <> kept_real OR outgoing <> kept_outgoing)
"""

LATEST_WINS_CLEAN_STOCK = f"""
SELECT line_id, file_id, code, description, uom, stock, real, outgoing, mese_rif FROM (
  SELECT *, row_number() OVER (PARTITION BY code, description, mese_rif
                               ORDER BY received_at DESC NULLS LAST, line_id DESC) AS rn FROM (
    SELECT l.line_id, l.file_id, {code('l.code')} AS code, l.description, {unit('l.uom')} AS uom,
           {qty('l.stock')} AS stock, {qty('l.real')} AS real, {qty('l.outgoing')} AS outgoing, l.mese_rif,
           f.received_at
    FROM stock_lines l LEFT JOIN stock_files f USING (file_id)))
WHERE rn = 1
"""

UNIT_MIX_BY_ITEM = f"""
{_KPI_BASE}, m AS (SELECT measures.*, clean.uom FROM measures JOIN clean USING (line_id) WHERE measures.code IS NOT NULL),
s AS (SELECT code, uom, count(*) AS lines, sum(consumo) AS consumo, sum(stock_avg) AS giacenza FROM m GROUP BY code, uom)
SELECT code, uom, lines, consumo, 100 * consumo / nullif(sum(consumo) OVER i, 0) AS consumo_pct, giacenza,
       100 * giacenza / nullif(sum(giacenza) OVER i, 0) AS giacenza_pct, count(*) OVER i AS units, count(*) OVER i > 1 AS mixed
FROM s WINDOW i AS (PARTITION BY code)
"""

DELIVERY_DELAY = f"""
WITH m AS (
  SELECT site, ref_year, {label('period')} AS month, min(received_at) AS received_at
  FROM stock_files JOIN file_years USING (file_id)
  WHERE stage IN ('export', 'prepared') AND ref_year IS NOT NULL AND {label('period')} IN ({MONTHS_LIST}) GROUP BY ALL),
d AS (
  SELECT *, date_diff('day', last_day(make_date(ref_year, [1, 2, 4, 5, 6, 7, 8][{ordinal('month')}], 1)),
                      CAST(received_at AS DATE)) AS days_late FROM m)
SELECT site, ref_year, month, received_at, days_late,
       rank() OVER (PARTITION BY ref_year, month ORDER BY days_late DESC) AS late_rank FROM d
"""

VALIDATE_STOCK_LINES = f"""
WITH l AS (SELECT DISTINCT * FROM stock_lines)
SELECT * FROM (
  SELECT line_id, file_id, list_filter([
    CASE WHEN coalesce({code('code')}, '') = '' THEN 'code' END,
    CASE WHEN coalesce({label('description')}, '') = '' THEN 'description' END,
    {', '.join(f"CASE WHEN coalesce({num(q)} >= 0, false) THEN NULL ELSE '{q}' END" for q in config.QUANTITIES)},
    CASE WHEN coalesce({label('mese_rif')} IN ({MONTHS_LIST}), false) THEN NULL ELSE 'mese_rif' END
  ], lambda x: x IS NOT NULL) AS broken FROM l)
WHERE len(broken) > 0
"""

STREAM_QA_METRICS = f"""
WITH b AS ({_qa_counts('stock_lines', 'code, description, mese_rif')})
{_long('b', 'value')}
"""

STREAM_MONTHLY_TURNOVER = KPI_REPORT
STREAM_CLEAN_STOCK = CLEAN_STOCK_TABLE
REFRESH_CLEAN_MONTHS = CLEAN_STOCK_TABLE

_SITE_LINES = f"""site_lines AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY site, ref_year, code, description, month ORDER BY line_id) AS rn FROM (
      SELECT l.line_id, f.site, y.ref_year, {code('l.code')} AS code, l.description, {unit('l.uom')} AS uom,
             {qty('l.stock')} AS stock, {qty('l.real')} AS real, {qty('l.outgoing')} AS outgoing, {label('l.mese_rif')} AS month
      FROM stock_lines l JOIN stock_files f USING (file_id) LEFT JOIN YEARS y USING (file_id))
    WHERE site IS NOT NULL AND code <> '' AND month IN ({MONTHS_LIST}))
  WHERE rn = 1)"""

REBALANCE_SITES = f"""
WITH {_SITE_LINES.replace('YEARS', '(SELECT DISTINCT file_id, 0 AS ref_year FROM stock_files)')},
means AS (SELECT code, uom, site, avg(outgoing) AS d, avg((stock + real) / 2) AS g FROM site_lines GROUP BY code, uom, site),
gifts AS (SELECT code, uom, site, sum(amount) OVER w AS stop, amount FROM (
            SELECT *, g - {config.TARGET_FACTOR} * d AS amount FROM means WHERE g > {config.TARGET_FACTOR} * d)
          WINDOW w AS (PARTITION BY code, uom ORDER BY site COLLATE C)),
needs AS (SELECT code, uom, site, sum(amount) OVER w AS stop, amount FROM (
            SELECT *, {config.TARGET_FACTOR} * d - g AS amount FROM means WHERE g < {config.SAFETY_FACTOR} * d)
          WINDOW w AS (PARTITION BY code, uom ORDER BY site COLLATE C))
SELECT * FROM (
  SELECT g.code, g.uom, g.site AS from_site, n.site AS to_site,
         least(g.stop, n.stop) - greatest(g.stop - g.amount, n.stop - n.amount) AS quantity
  FROM gifts g JOIN needs n ON g.code = n.code AND g.uom = n.uom)
WHERE quantity >= 0.001
"""

STOCK_ROLL_FORWARD = f"""
WITH {_SITE_LINES.replace('YEARS', 'file_years')},
sums AS (SELECT site, ref_year, code, month, list_position([{MONTHS_LIST}], month) AS n, sum(stock) AS closing, sum(outgoing) AS outgoing
         FROM site_lines WHERE ref_year IS NOT NULL GROUP BY site, ref_year, code, month),
linked AS (SELECT s.site, s.ref_year, s.code, s.month, b.closing AS opening, s.outgoing, s.closing,
                  s.closing - b.closing + s.outgoing AS raw
           FROM sums s JOIN sums b ON b.site = s.site AND b.ref_year = s.ref_year AND b.code = s.code AND b.n = s.n - 1
           WHERE s.month NOT IN ('GENNAIO', 'APRILE')),
balanced AS (SELECT *, CASE WHEN abs(raw) < 1e-9 * (opening + closing + outgoing) THEN 0 ELSE raw END AS x FROM linked)
SELECT site, ref_year, code, month, opening, outgoing, closing, greatest(x, 0.0) AS receipts, greatest(-x, 0.0) AS lost FROM balanced
"""

ABC_CLASSES = f"""
{_KPI_BASE},
items AS (SELECT c.uom, c.code, round(sum(c.outgoing), 6) AS consumo_tot FROM kclean c JOIN measures m USING (line_id)
          WHERE c.code IS NOT NULL GROUP BY c.uom, c.code),
ranked AS (SELECT *, row_number() OVER w AS position, sum(CAST(consumo_tot AS DECIMAL(38, 6))) OVER w AS upto,
                  sum(CAST(consumo_tot AS DECIMAL(38, 6))) OVER (PARTITION BY uom) AS total
           FROM items WINDOW w AS (PARTITION BY uom ORDER BY consumo_tot DESC, code COLLATE C ROWS UNBOUNDED PRECEDING)),
placed AS (SELECT *, upto - CAST(consumo_tot AS DECIMAL(38, 6)) AS before FROM ranked)
SELECT uom, code, consumo_tot, position, CASE WHEN total > 0 THEN 100 * CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_pct,
       CASE WHEN consumo_tot = 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS classe
FROM placed
"""

_SPACED = f"nullif(regexp_replace({label('description')}, '[{WHITESPACE}]+', ' ', 'g'), '')"
ITEM_MASTER = f"""
WITH l AS (SELECT DISTINCT line_id, file_id, {code('code')} AS code, {_SPACED} AS description, {unit('uom')} AS uom
           FROM stock_lines WHERE {code('code')} <> ''),
d AS (SELECT code, description, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, description COLLATE C) AS r
      FROM l WHERE description IS NOT NULL GROUP BY code, description),
u AS (SELECT code, uom, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, uom COLLATE C) AS r FROM l GROUP BY code, uom),
t AS (SELECT code, count(DISTINCT description) AS descriptions, count(DISTINCT uom) AS units, count(*) AS lines,
             count(DISTINCT site) AS sites, min(received_at) AS first_received, max(received_at) AS last_received
      FROM l LEFT JOIN stock_files USING (file_id) GROUP BY code)
SELECT t.code, d.description, descriptions, u.uom, units, lines, sites, first_received, last_received
FROM t LEFT JOIN d ON d.code = t.code AND d.r = 1 JOIN u ON u.code = t.code AND u.r = 1
"""

PREPARATION_CHANGES = f"""
WITH {_RESOLVE},
wide AS (SELECT file_id, {', '.join(f"max(position) FILTER (WHERE target = {_q(t)}) AS {t}_pos" for t in config.SHEET_TARGETS)}
         FROM chosen GROUP BY file_id),
stems AS (SELECT file_id, stage, received_at, {_FILE_STEM} AS file FROM sheetf),
cells AS (SELECT s.file, s.stage, {code('r.cells[w.code_pos]')} AS code, r.cells[w.description_pos] AS description,
                 {', '.join(f"{num(f'r.cells[w.{q}_pos]')} AS {q}" for q in config.QUANTITIES)},
                 row_number() OVER (PARTITION BY s.file, s.stage, {code('r.cells[w.code_pos]')}, r.cells[w.description_pos]
                                    ORDER BY s.received_at NULLS FIRST, r.file_id, r.row_no) AS rn
          FROM sheet_rows r JOIN stems s USING (file_id) JOIN wide w USING (file_id)
          WHERE len(list_filter(r.cells, lambda c: c IS NOT NULL)) > 0
            AND s.file IN (SELECT file FROM stems GROUP BY file HAVING count(DISTINCT stage) = 2)),
b AS (SELECT *, 1 AS here FROM cells WHERE rn = 1 AND stage = 'original'),
a AS (SELECT *, 1 AS here FROM cells WHERE rn = 1 AND stage = 'prepared')
SELECT coalesce(b.file, a.file) AS file, coalesce(b.code, a.code) AS code, coalesce(b.description, a.description) AS description,
       CASE WHEN b.here IS NULL THEN 'added' WHEN a.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.stock AS stock_raw, a.stock AS stock_clean, b.real AS real_raw, a.real AS real_clean,
       b.outgoing AS outgoing_raw, a.outgoing AS outgoing_clean
FROM b FULL JOIN a ON a.file = b.file AND a.code IS NOT DISTINCT FROM b.code AND a.description IS NOT DISTINCT FROM b.description
WHERE b.here IS NULL OR a.here IS NULL OR a.stock IS DISTINCT FROM b.stock OR a.real IS DISTINCT FROM b.real
   OR a.outgoing IS DISTINCT FROM b.outgoing
"""

_MEDIAN_OF = """
SELECT line_id, '{q}' AS column_name, code, uom, {q} AS value,
       quantile_disc({q}, 0.5) OVER item AS median, count(*) OVER item AS n
FROM clean WHERE code <> '' AND {q} >= 0.001 WINDOW item AS (PARTITION BY code, description, uom)"""
QUANTITY_OUTLIERS = f"""
WITH {_CLEAN}, judged AS ({" UNION ALL ".join(_MEDIAN_OF.format(q=q) for q in config.QUANTITIES)})
SELECT line_id, column_name, code, uom, value, median FROM judged WHERE n >= 4 AND (value > 8 * median OR value < median / 8)
"""

TURNOVER_HISTORY = f"""
WITH arrived AS (
  SELECT l.line_id, {code('code')} AS code, description, l.mese_rif, {label('mese_rif')} AS mese, {qty('stock')} AS stock,
         {qty('real')} AS real, {qty('outgoing')} AS outgoing, CAST({_UTC('f.received_at')} AS DATE) AS day
  FROM stock_lines l JOIN stock_files f USING (file_id) WHERE {label('mese_rif')} IN ({MONTHS_LIST})),
days AS (SELECT DISTINCT mese, day FROM arrived),
states AS (
  SELECT d.day AS as_of, a.*, min(a.day) OVER k AS key_since, row_number() OVER (k ORDER BY line_id, a.day) AS rn
  FROM days d JOIN arrived a ON a.mese = d.mese AND a.day <= d.day
  WINDOW k AS (PARTITION BY d.day, a.code, a.description, a.mese_rif))
SELECT mese AS mese_rif, as_of AS day, count(*) AS lines, sum(outgoing) AS consumo_tot, avg((stock + real) / 2) AS stock_med,
       CASE WHEN avg((stock + real) / 2) > 0 THEN sum(outgoing) / avg((stock + real) / 2) ELSE 0.0 END AS turnover_m,
       count(*) FILTER (key_since = as_of) AS added, count(*) FILTER (day = as_of AND key_since < as_of) AS replaced
FROM states WHERE rn = 1 GROUP BY mese, as_of
"""

REFERENCE_SQL = {
    "clean_stock_table": CLEAN_STOCK_TABLE,
    "kpi_report": KPI_REPORT,
    "data_dictionary": DATA_DICTIONARY,
    "chart_series": CHART_SERIES,
    "missing_month_files": MISSING_MONTH_FILES,
    "rows_per_file": ROWS_PER_FILE,
    "dedup_dropped_rows": DEDUP_DROPPED_ROWS,
    "parse_quantities": PARSE_QUANTITIES,
    "normalize_item_codes": NORMALIZE_ITEM_CODES,
    "normalize_units": NORMALIZE_UNITS,
    "normalize_period_labels": NORMALIZE_PERIOD_LABELS,
    "code_spelling_variants": CODE_SPELLING_VARIANTS,
    "unit_value_counts": UNIT_VALUE_COUNTS,
    "line_measures": LINE_MEASURES,
    "column_types": COLUMN_TYPES,
    "column_cardinality": COLUMN_CARDINALITY,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "column_ranges": COLUMN_RANGES,
    "column_examples": COLUMN_EXAMPLES,
    "unit_top_values": UNIT_TOP_VALUES,
    "month_domain_values": MONTH_DOMAIN_VALUES,
    "raw_lines_dictionary": RAW_LINES_DICTIONARY,
    "monthly_turnover": MONTHLY_TURNOVER,
    "monthly_dio": MONTHLY_DIO,
    "period_turnover": PERIOD_TURNOVER,
    "mean_dio": MEAN_DIO,
    "item_demand": ITEM_DEMAND,
    "item_stock_class": ITEM_STOCK_CLASS,
    "stock_class_distribution": STOCK_CLASS_DISTRIBUTION,
    "item_rotation_class": ITEM_ROTATION_CLASS,
    "rotation_class_distribution": ROTATION_CLASS_DISTRIBUTION,
    "site_monthly_turnover": SITE_MONTHLY_TURNOVER,
    "site_stock_class_distribution": SITE_STOCK_CLASS_DISTRIBUTION,
    "refresh_clean_months": REFRESH_CLEAN_MONTHS,
    "repeated_month_files": REPEATED_MONTH_FILES,
    "file_dedup_loss": FILE_DEDUP_LOSS,
    "inventory_accuracy": INVENTORY_ACCURACY,
    "ignored_corrections": IGNORED_CORRECTIONS,
    "unit_mix_by_item": UNIT_MIX_BY_ITEM,
    "delivery_delay": DELIVERY_DELAY,
    "validate_stock_lines": VALIDATE_STOCK_LINES,
    "rebalance_sites": REBALANCE_SITES,
    "stock_roll_forward": STOCK_ROLL_FORWARD,
    "abc_classes": ABC_CLASSES,
    "item_master": ITEM_MASTER,
    "quantity_outliers": QUANTITY_OUTLIERS,
    "turnover_history": TURNOVER_HISTORY,
    "extended_data_dictionary": EXTENDED_DATA_DICTIONARY,
    "latest_wins_clean_stock": LATEST_WINS_CLEAN_STOCK,
    "stream_clean_stock": STREAM_CLEAN_STOCK,
    "stream_qa_metrics": STREAM_QA_METRICS,
    "stream_monthly_turnover": STREAM_MONTHLY_TURNOVER,
}
