"""Expected-result SQL (DuckDB dialect) of the surveillance jobs, over the same tables."""

from __future__ import annotations

from vigia.functions import codes
from vigia.plans.notifications_sql import CASES, DEATHS, ISO_DATE_SQL, SILVER_CTE, VALID_SQL


def _date(column: str) -> str:
    return "(" + ISO_DATE_SQL.replace("DT_NOTIFIC", column) + ")"


DAILY_OCCUPANCY_SQL = SILVER_CTE + f""",
stays AS (
  SELECT SG_UF_NOT, {_date("DT_INTERNA")} AS de, {_date("DT_EVOLUCA")} AS ate, 1 AS hospital, 0 AS uti
  FROM silver JOIN notification_dates USING (row_id)
  UNION ALL
  SELECT SG_UF_NOT, {_date("DT_ENTUTI")}, {_date("DT_SAIDUTI")}, 0, 1
  FROM silver JOIN notification_dates USING (row_id)),
days AS (
  SELECT SG_UF_NOT, hospital, uti, unnest(generate_series(de, ate - 1, INTERVAL 1 DAY)) AS dia
  FROM stays WHERE ate - de BETWEEN 1 AND 365)
SELECT SG_UF_NOT, CAST(dia AS DATE) AS dia, CAST(sum(hospital) AS BIGINT) AS internados, CAST(sum(uti) AS BIGINT) AS em_uti
FROM days GROUP BY ALL
"""

ONSET_DELAYS_SQL = SILVER_CTE + f""",
delays AS (
  SELECT 'sintoma_internacao' AS medida, ANO, SG_UF_NOT, {_date("DT_INTERNA")} - {_date("DT_SIN_PRI")} AS dias
  FROM silver JOIN notification_dates USING (row_id)
  UNION ALL
  SELECT 'sintoma_notificacao', ANO, SG_UF_NOT, {ISO_DATE_SQL} - {_date("DT_SIN_PRI")}
  FROM silver JOIN notification_dates USING (row_id))
SELECT medida, ANO, SG_UF_NOT, count(*) AS linhas, CAST(quantile_disc(dias, 0.5) AS INTEGER) AS mediana,
  CAST(quantile_disc(dias, 0.9) AS INTEGER) AS p90, count(*) FILTER (WHERE dias < 0) AS negativos
FROM delays WHERE dias IS NOT NULL GROUP BY ALL
"""

ENDEMIC_ALERTS_SQL = SILVER_CTE + f""",
weekly AS (
  SELECT upper(trim(SG_UF_NOT, ' ')) AS uf, ANO, SEM_NOT, count(*) AS notificacoes FROM silver
  WHERE ANO IS NOT NULL AND SEM_NOT BETWEEN 1 AND 52 AND upper(trim(SG_UF_NOT, ' ')) IN {tuple(codes.STATE_CODES)}
  GROUP BY ALL),
years AS (SELECT DISTINCT ANO AS earlier FROM weekly),
compared AS (
  SELECT w.uf, w.ANO, w.SEM_NOT, w.notificacoes, count(earlier) AS anos,
    avg(CASE WHEN earlier IS NOT NULL THEN coalesce(p.notificacoes, 0) END) AS m,
    stddev_samp(CASE WHEN earlier IS NOT NULL THEN coalesce(p.notificacoes, 0) END) AS s
  FROM weekly w LEFT JOIN years ON earlier < w.ANO
  LEFT JOIN weekly p ON p.uf = w.uf AND p.SEM_NOT = w.SEM_NOT AND p.ANO = earlier
  GROUP BY ALL)
SELECT uf, ANO, SEM_NOT, notificacoes, anos, CASE WHEN anos >= 2 THEN m END AS media,
  CASE WHEN anos >= 2 THEN s END AS desvio, CASE WHEN anos >= 2 THEN m + 1.96 * s END AS limite,
  CASE WHEN anos >= 2 THEN notificacoes > m + 1.96 * s + 0.000001 END AS alerta
FROM compared
"""

OUTCOMES_AS_KNOWN_SQL = f"""
WITH dates AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS conhecido_em FROM notifications),
valid AS (
  SELECT *, CAST(year({ISO_DATE_SQL}) AS INTEGER) AS ANO, CAST(lead(ingested_at) OVER (
    PARTITION BY NU_NOTIFIC, SEM_NOT ORDER BY ingested_at, row_id) AS DATE) AS replaced
  FROM notifications WHERE {VALID_SQL})
SELECT conhecido_em, ANO, SEM_NOT, {CASES} AS casos, {DEATHS} AS obitos
FROM dates JOIN valid ON CAST(ingested_at AS DATE) <= conhecido_em AND (replaced IS NULL OR replaced > conhecido_em)
GROUP BY ALL
"""

_FACTORS = sorted([*codes.SYMPTOMS, *codes.COMORBIDITIES])

FACTOR_PAIRS_SQL = SILVER_CTE + ", pairs AS (" + " UNION ALL ".join(
    f"SELECT '{a}+{b}' AS fatores, 2 AS tamanho, count(*) AS linhas, {DEATHS} AS obitos FROM silver WHERE {a} = 1 AND {b} = 1"
    for i, a in enumerate(_FACTORS) for b in _FACTORS[i + 1:]
) + f""")
SELECT fatores, tamanho, linhas, obitos, obitos / linhas AS letalidade,
  (obitos / linhas) / nullif((SELECT {DEATHS} / count(*) FROM silver), 0) AS lift
FROM pairs WHERE linhas > 0 AND linhas * 100 >= (SELECT count(*) FROM silver)
"""

_VERSION_COLUMNS = ", ".join(codes.SOURCE_COLUMNS)
NOTIFICATION_VERSIONS_SQL = f"""
WITH ordered AS (
  SELECT *, row({_VERSION_COLUMNS}) AS content,
    row_number() OVER w AS place, lag(row({_VERSION_COLUMNS})) OVER w AS before
  FROM notifications WHERE {VALID_SQL}
  WINDOW w AS (PARTITION BY NU_NOTIFIC, SEM_NOT ORDER BY ingested_at, row_id)),
numbered AS (
  SELECT *, sum((place = 1 OR content IS DISTINCT FROM before)::INT)
    OVER (PARTITION BY NU_NOTIFIC, SEM_NOT ORDER BY place) AS versao
  FROM ordered),
versions AS (
  SELECT NU_NOTIFIC, SEM_NOT, versao, min(place) AS place, count(*) AS copias
  FROM numbered GROUP BY ALL)
SELECT n.row_id, n.NU_NOTIFIC, n.SEM_NOT, n.versao::BIGINT AS versao, n.ingested_at AS valido_de,
  lead(n.ingested_at) OVER (PARTITION BY n.NU_NOTIFIC, n.SEM_NOT ORDER BY n.versao) AS valido_ate,
  v.copias, n.EVOLUCAO, n.UTI
FROM numbered n JOIN versions v
  ON n.NU_NOTIFIC IS NOT DISTINCT FROM v.NU_NOTIFIC AND n.SEM_NOT = v.SEM_NOT AND n.place = v.place
"""
