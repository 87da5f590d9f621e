"""Expected-result SQL (DuckDB dialect) of the release jobs, over the same tables."""

from __future__ import annotations

from vigia.functions import codes
from vigia.plans.notifications_sql import CASES, DEATHS, SILVER_CTE

_COUNTS = "sum(linhas)::BIGINT AS linhas, sum(casos)::BIGINT AS casos, sum(obitos)::BIGINT AS obitos"

OPEN_NOTIFICATIONS_SQL = SILVER_CTE + f""",
g1 AS (
  SELECT ANO, SEM_NOT, uf, FAIXA_ETARIA, count(*) AS linhas, {CASES} AS casos, {DEATHS} AS obitos
  FROM (SELECT *, CASE WHEN upper(trim(SG_UF_NOT, ' ')) IN {tuple(codes.STATE_CODES)} THEN upper(trim(SG_UF_NOT, ' ')) END AS uf FROM silver)
  GROUP BY ALL),
g2 AS (SELECT ANO, uf, FAIXA_ETARIA, {_COUNTS} FROM g1 WHERE linhas < 10 GROUP BY ALL),
g3 AS (SELECT ANO, uf, {_COUNTS} FROM g2 WHERE linhas < 10 GROUP BY ALL),
g4 AS (SELECT ANO, {_COUNTS} FROM g3 WHERE linhas < 10 GROUP BY ALL),
g5 AS (SELECT {_COUNTS} FROM g4 WHERE linhas < 10)
SELECT 1 AS nivel, ANO, SEM_NOT, uf, FAIXA_ETARIA, linhas, casos, obitos FROM g1 WHERE linhas >= 10
UNION ALL SELECT 2, ANO, NULL, uf, FAIXA_ETARIA, linhas, casos, obitos FROM g2 WHERE linhas >= 10
UNION ALL SELECT 3, ANO, NULL, uf, NULL, linhas, casos, obitos FROM g3 WHERE linhas >= 10
UNION ALL SELECT 4, ANO, NULL, NULL, NULL, linhas, casos, obitos FROM g4 WHERE linhas >= 10
UNION ALL SELECT 5, NULL, NULL, NULL, NULL, linhas, casos, obitos FROM g5 WHERE linhas >= 10
"""

VACCINATION_EFFECT_SQL = SILVER_CTE + """,
counted AS (
  SELECT FAIXA_ETARIA, ANO, NU_IDADE_N // 10 AS decade, QTD_COMORBIDADES AS c, VAC_COV_STATUS AS status,
    count(*)::DOUBLE AS n, count(*) FILTER (WHERE EVOLUCAO IN (2, 3))::DOUBLE AS a
  FROM silver WHERE EVOLUCAO IN (1, 2, 3, 9) GROUP BY ALL),
strata AS (
  SELECT s.FAIXA_ETARIA, k.status, coalesce(v.n, 0) AS n, coalesce(v.a, 0) AS a, coalesce(u.n, 0) AS m, coalesce(u.a, 0) AS b
  FROM (SELECT DISTINCT FAIXA_ETARIA, ANO, decade, c FROM counted) s
  CROSS JOIN (VALUES ('parcial'), ('completo'), ('reforco')) k(status)
  LEFT JOIN counted v ON v.FAIXA_ETARIA = s.FAIXA_ETARIA AND v.ANO IS NOT DISTINCT FROM s.ANO
    AND v.decade = s.decade AND v.c = s.c AND v.status = k.status
  LEFT JOIN counted u ON u.FAIXA_ETARIA = s.FAIXA_ETARIA AND u.ANO IS NOT DISTINCT FROM s.ANO
    AND u.decade = s.decade AND u.c = s.c AND u.status = 'nao_vacinado'),
pooled AS (
  SELECT FAIXA_ETARIA, status, sum(n) AS n, sum(a) AS a, sum(m) AS m, sum(b) AS b,
    coalesce(sum(a * m / (n + m)) FILTER (WHERE n + m > 0), 0) AS above,
    coalesce(sum(b * n / (n + m)) FILTER (WHERE n + m > 0), 0) AS below,
    coalesce(sum((a + b) * n * m / (n + m) ** 2 - a * b / (n + m)) FILTER (WHERE n + m > 0), 0) AS spread
  FROM strata GROUP BY ALL)
SELECT FAIXA_ETARIA, status AS VAC_COV_STATUS, n::BIGINT AS linhas, a::BIGINT AS obitos,
  (a / n) / nullif(b / nullif(m, 0), 0) AS risco_bruto, above / nullif(below, 0) AS risco_ajustado,
  above / nullif(below, 0) * exp(-1.96 * sqrt(spread / nullif(above * below, 0))) AS minimo,
  above / nullif(below, 0) * exp(1.96 * sqrt(spread / nullif(above * below, 0))) AS maximo
FROM pooled WHERE n > 0
"""
