"""Expected-result SQL (DuckDB dialect) stating what the notification jobs return.

Each constant is a self-contained query over a view named ``notifications``; the
tests compare the Spark jobs with them. They are plain SQL over one table, written
independently of the DataFrame code.
"""

from __future__ import annotations

from vigia.functions import codes


def _flags(columns: list[str]) -> str:
    return " + ".join(f"coalesce({c} = 1, false)::INT" for c in columns)


ISO_DATE_SQL = (
    r"CASE WHEN regexp_matches(DT_NOTIFIC, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$') "
    r"THEN CAST(try_strptime(substr(DT_NOTIFIC, 1, 10), '%Y-%m-%d') AS DATE) END"
)

VALID_SQL = (
    "NU_IDADE_N BETWEEN 0 AND 120 AND EVOLUCAO IS NOT NULL AND SG_UF_NOT IS NOT NULL AND SEM_NOT IS NOT NULL"
)

SILVER_CTE = f"""
WITH silver AS (
  SELECT *,
    CAST(year({ISO_DATE_SQL}) AS INTEGER) AS ANO,
    CASE WHEN NU_IDADE_N >= 0 AND NU_IDADE_N < 18 THEN 'menor'
         WHEN NU_IDADE_N >= 18 AND NU_IDADE_N < 60 THEN 'adulto' ELSE 'idoso' END AS FAIXA_ETARIA,
    ({_flags(codes.SYMPTOMS)}) AS QTD_SINTOMAS,
    ({_flags(codes.COMORBIDITIES)}) AS QTD_COMORBIDADES,
    coalesce(HOSPITAL = 1, false)::INT AS HOSPITALIZADO_BIN,
    coalesce(UTI = 1, false)::INT AS UTI_BIN,
    coalesce(SUPORT_VEN = 1, false)::INT AS SUPORT_VEN_BIN,
    CASE WHEN VACINA_COV = 2 THEN 'nao_vacinado'
         WHEN VACINA_COV = 1 AND DOSE_1_COV = 1 AND DOSE_2_COV <> 1 THEN 'parcial'
         WHEN VACINA_COV = 1 AND DOSE_2_COV = 1 AND DOSE_REF <> 1 THEN 'completo'
         WHEN VACINA_COV = 1 AND DOSE_REF = 1 THEN 'reforco'
         ELSE 'ignorado' END AS VAC_COV_STATUS
  FROM notifications
  WHERE {VALID_SQL}
  QUALIFY row_number() OVER (PARTITION BY NU_NOTIFIC, SEM_NOT ORDER BY ingested_at DESC, row_id DESC) = 1
)
"""

CASES = "count(*) FILTER (WHERE EVOLUCAO IN (1, 9))"
DEATHS = "count(*) FILTER (WHERE EVOLUCAO IN (2, 3))"

SILVER_ROWS_SQL = SILVER_CTE + """
SELECT row_id, NU_NOTIFIC, SEM_NOT, SG_UF_NOT, NU_IDADE_N, EVOLUCAO, ANO, FAIXA_ETARIA, QTD_SINTOMAS,
       QTD_COMORBIDADES, HOSPITALIZADO_BIN, UTI_BIN, SUPORT_VEN_BIN, VAC_COV_STATUS
FROM silver
"""

BRONZE_KEYS_SQL = """
SELECT row_id, extract_file, NU_NOTIFIC, DT_NOTIFIC, SEM_NOT, SG_UF_NOT, NU_IDADE_N, EVOLUCAO FROM notifications
"""

DEDUPED_WITH_COPIES_SQL = f"""
SELECT arg_max(row_id, (ingested_at, row_id)) AS row_id, NU_NOTIFIC, SEM_NOT,
       arg_max(EVOLUCAO, (ingested_at, row_id)) AS EVOLUCAO, max(ingested_at) AS ingested_at,
       count(*) AS copies
FROM notifications WHERE {VALID_SQL}
GROUP BY NU_NOTIFIC, SEM_NOT
"""

REJECTED_ROWS_SQL = """
SELECT row_id, NU_NOTIFIC, SEM_NOT,
  CASE WHEN NU_IDADE_N IS NULL OR NU_IDADE_N NOT BETWEEN 0 AND 120 THEN 'age'
       WHEN EVOLUCAO IS NULL THEN 'outcome' WHEN SG_UF_NOT IS NULL THEN 'state' ELSE 'week' END AS reason
FROM notifications
WHERE NOT coalesce(NU_IDADE_N BETWEEN 0 AND 120, false) OR EVOLUCAO IS NULL OR SG_UF_NOT IS NULL OR SEM_NOT IS NULL
"""

WEEKLY_OUTCOMES_SQL = SILVER_CTE + f"""
SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, {CASES} AS casos, {DEATHS} AS obitos
FROM silver GROUP BY ALL ORDER BY SEM_NOT
"""

WEEKLY_SYMPTOMS_SQL = SILVER_CTE + f"""
SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, {CASES} AS casos, {DEATHS} AS obitos,
  CAST(sum(QTD_SINTOMAS) AS BIGINT) AS sintomas_totais,
  count(*) FILTER (WHERE DISPNEIA = 1) AS casos_dispneia, count(*) FILTER (WHERE SATURACAO = 1) AS casos_sat_baixa
FROM silver GROUP BY ALL
"""

WEEKLY_COMORBIDITIES_SQL = SILVER_CTE + """
SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA,
  count(*) FILTER (WHERE QTD_COMORBIDADES > 0) AS casos_com_comorb,
  count(*) FILTER (WHERE QTD_COMORBIDADES = 0) AS casos_sem_comorb,
  count(*) FILTER (WHERE QTD_COMORBIDADES > 0 AND EVOLUCAO IN (2, 3)) AS obitos_com_comorb,
  count(*) FILTER (WHERE QTD_COMORBIDADES = 0 AND EVOLUCAO IN (2, 3)) AS obitos_sem_comorb
FROM silver GROUP BY ALL
"""

WEEKLY_HOSPITAL_CARE_SQL = SILVER_CTE + """
SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA,
  CAST(sum(HOSPITALIZADO_BIN) AS BIGINT) AS internacoes, CAST(sum(UTI_BIN) AS BIGINT) AS casos_uti,
  CAST(sum(SUPORT_VEN_BIN) AS BIGINT) AS casos_suporte_ven,
  count(*) FILTER (WHERE EVOLUCAO IN (2, 3) AND UTI_BIN = 1) AS obitos_em_uti
FROM silver GROUP BY ALL
"""

WEEKLY_LAB_TESTS_SQL = SILVER_CTE + """
SELECT SEM_NOT, SG_UF_NOT, count(*) FILTER (WHERE PCR_SARS2 = 1) AS confirmados_pcr,
  count(*) FILTER (WHERE AN_SARS2 = 1) AS confirmados_antigeno
FROM silver GROUP BY ALL
"""

WEEKLY_VACCINATION_SQL = SILVER_CTE + f"""
SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, VAC_COV_STATUS, {CASES} AS casos, {DEATHS} AS obitos,
  CAST(sum(HOSPITALIZADO_BIN) AS BIGINT) AS internacoes, CAST(sum(UTI_BIN) AS BIGINT) AS casos_uti
FROM silver GROUP BY ALL
"""


GOLD_MARTS_LONG_SQL = SILVER_CTE + f""",
p AS (SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, {CASES} AS casos, {DEATHS} AS obitos FROM silver GROUP BY ALL),
s AS (SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, {CASES} AS casos, {DEATHS} AS obitos,
        CAST(sum(QTD_SINTOMAS) AS BIGINT) AS sintomas_totais,
        count(*) FILTER (WHERE DISPNEIA = 1) AS casos_dispneia,
        count(*) FILTER (WHERE SATURACAO = 1) AS casos_sat_baixa FROM silver GROUP BY ALL),
c AS (SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA,
        count(*) FILTER (WHERE QTD_COMORBIDADES > 0) AS casos_com_comorb,
        count(*) FILTER (WHERE QTD_COMORBIDADES = 0) AS casos_sem_comorb,
        count(*) FILTER (WHERE QTD_COMORBIDADES > 0 AND EVOLUCAO IN (2, 3)) AS obitos_com_comorb,
        count(*) FILTER (WHERE QTD_COMORBIDADES = 0 AND EVOLUCAO IN (2, 3)) AS obitos_sem_comorb
      FROM silver GROUP BY ALL),
i AS (SELECT SEM_NOT, SG_UF_NOT, FAIXA_ETARIA,
        CAST(sum(HOSPITALIZADO_BIN) AS BIGINT) AS internacoes, CAST(sum(UTI_BIN) AS BIGINT) AS casos_uti,
        CAST(sum(SUPORT_VEN_BIN) AS BIGINT) AS casos_suporte_ven,
        count(*) FILTER (WHERE EVOLUCAO IN (2, 3) AND UTI_BIN = 1) AS obitos_em_uti FROM silver GROUP BY ALL),
t AS (SELECT SEM_NOT, SG_UF_NOT, CAST(NULL AS VARCHAR) AS FAIXA_ETARIA,
        count(*) FILTER (WHERE PCR_SARS2 = 1) AS confirmados_pcr,
        count(*) FILTER (WHERE AN_SARS2 = 1) AS confirmados_antigeno FROM silver GROUP BY ALL)
SELECT 'ouro_principal' AS mart, SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, measure, CAST(value AS BIGINT) AS value
  FROM (UNPIVOT p ON casos, obitos INTO NAME measure VALUE value)
UNION ALL SELECT 'ouro_sintomas', SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, measure, CAST(value AS BIGINT)
  FROM (UNPIVOT s ON casos, obitos, sintomas_totais, casos_dispneia, casos_sat_baixa INTO NAME measure VALUE value)
UNION ALL SELECT 'ouro_comorb', SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, measure, CAST(value AS BIGINT)
  FROM (UNPIVOT c ON casos_com_comorb, casos_sem_comorb, obitos_com_comorb, obitos_sem_comorb
        INTO NAME measure VALUE value)
UNION ALL SELECT 'ouro_internacao', SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, measure, CAST(value AS BIGINT)
  FROM (UNPIVOT i ON internacoes, casos_uti, casos_suporte_ven, obitos_em_uti INTO NAME measure VALUE value)
UNION ALL SELECT 'ouro_testes', SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, measure, CAST(value AS BIGINT)
  FROM (UNPIVOT t ON confirmados_pcr, confirmados_antigeno INTO NAME measure VALUE value)
"""

SILVER_ROWS_PER_YEAR_SQL = SILVER_CTE + "SELECT ANO, count(*) AS linhas FROM silver GROUP BY ANO"

YEARLY_WEEKLY_OUTCOMES_SQL = SILVER_CTE + f"""
SELECT ANO, SEM_NOT, SG_UF_NOT, FAIXA_ETARIA, {CASES} AS casos, {DEATHS} AS obitos FROM silver GROUP BY ALL
"""

WEEK_STATE_TOTALS_SQL = SILVER_CTE + f"""
SELECT SEM_NOT, SG_UF_NOT, count(*) AS rows, {CASES} AS casos, {DEATHS} AS obitos,
  CAST(sum(HOSPITALIZADO_BIN) AS BIGINT) AS internacoes, CAST(sum(UTI_BIN) AS BIGINT) AS casos_uti,
  count(*) FILTER (WHERE PCR_SARS2 = 1) AS confirmados_pcr
FROM silver GROUP BY ALL
"""

NATIONAL_SERIES_SQL = SILVER_CTE + f"""
SELECT ANO, SEM_NOT, casos, obitos,
  CAST(sum(obitos) OVER (PARTITION BY ANO ORDER BY SEM_NOT ROWS UNBOUNDED PRECEDING) AS BIGINT) AS obitos_acumulados
FROM (SELECT ANO, SEM_NOT, {CASES} AS casos, {DEATHS} AS obitos FROM silver GROUP BY ALL)
"""

SYMPTOM_SHARES_SQL = SILVER_CTE + f"""
, classed AS (
  SELECT *, CASE WHEN EVOLUCAO IN (2, 3) THEN 'obito' WHEN EVOLUCAO IN (1, 9) THEN 'caso' ELSE 'outro' END AS classe
  FROM silver)
SELECT FAIXA_ETARIA, classe, s.sintoma, count(*) AS rows,
  count(*) FILTER (WHERE (CASE s.sintoma {' '.join(f"WHEN '{c}' THEN {c}" for c in codes.SYMPTOMS)} END) = 1) AS com_sintoma,
  com_sintoma / rows AS share
FROM classed, (SELECT unnest({codes.SYMPTOMS!r}) AS sintoma) s
GROUP BY FAIXA_ETARIA, classe, s.sintoma
"""

COMORBIDITY_DEATH_SHARES_SQL = SILVER_CTE + f"""
SELECT FAIXA_ETARIA, m.comorbidade,
  count(*) FILTER (WHERE (CASE m.comorbidade {' '.join(f"WHEN '{c}' THEN {c}" for c in codes.COMORBIDITIES)} END) = 1) AS com,
  count(*) FILTER (WHERE (CASE m.comorbidade {' '.join(f"WHEN '{c}' THEN {c}" for c in codes.COMORBIDITIES)} END) = 1
                   AND EVOLUCAO IN (2, 3)) AS obitos_com,
  CASE WHEN com > 0 THEN obitos_com / com END AS share_obito
FROM silver, (SELECT unnest({codes.COMORBIDITIES!r}) AS comorbidade) m
GROUP BY FAIXA_ETARIA, m.comorbidade
"""

SYMPTOM_COUNT_HISTOGRAM_SQL = SILVER_CTE + f"""
SELECT FAIXA_ETARIA, QTD_SINTOMAS, count(*) AS rows, {DEATHS} AS obitos FROM silver GROUP BY ALL
"""

VACCINATION_BY_YEAR_SQL = SILVER_CTE + f"""
SELECT ANO, SG_UF_NOT, VAC_COV_STATUS, count(*) AS rows, {DEATHS} AS obitos,
  CAST(sum(UTI_BIN) AS BIGINT) AS casos_uti FROM silver GROUP BY ALL
"""

LAB_OVERLAP_SQL = SILVER_CTE + """
SELECT ANO, SG_UF_NOT,
  count(*) FILTER (WHERE PCR_SARS2 = 1 AND AN_SARS2 IS DISTINCT FROM 1) AS so_pcr,
  count(*) FILTER (WHERE PCR_SARS2 IS DISTINCT FROM 1 AND AN_SARS2 = 1) AS so_antigeno,
  count(*) FILTER (WHERE PCR_SARS2 = 1 AND AN_SARS2 = 1) AS ambos,
  count(*) FILTER (WHERE PCR_SARS2 IS DISTINCT FROM 1 AND AN_SARS2 IS DISTINCT FROM 1) AS nenhum
FROM silver GROUP BY ALL
"""

OUTCOME_REVISIONS_SQL = f"""
WITH g AS (
  SELECT NU_NOTIFIC, SEM_NOT, count(*) AS n,
    arg_min(EVOLUCAO, (ingested_at, row_id)) AS first_outcome,
    arg_max(EVOLUCAO, (ingested_at, row_id)) AS last_outcome,
    arg_max(SG_UF_NOT, (ingested_at, row_id)) AS state
  FROM notifications WHERE {VALID_SQL} AND NU_NOTIFIC IS NOT NULL
  GROUP BY NU_NOTIFIC, SEM_NOT HAVING count(*) >= 2)
SELECT state AS SG_UF_NOT, count(*) AS grupos,
  count(*) FILTER (WHERE first_outcome <> last_outcome) AS revisados,
  count(*) FILTER (WHERE last_outcome IN (2, 3) AND first_outcome NOT IN (2, 3)) AS para_obito
FROM g GROUP BY state
"""

CASE_GROWTH_SQL = SILVER_CTE + f"""
, w AS (SELECT ANO, SG_UF_NOT, SEM_NOT, {CASES} AS casos FROM silver GROUP BY ALL)
SELECT a.ANO, a.SG_UF_NOT, a.SEM_NOT, a.casos,
  CASE WHEN a.SEM_NOT = 1 THEN 0 ELSE coalesce(b.casos, 0) END AS casos_anterior,
  CASE WHEN casos_anterior <> 0 THEN a.casos / casos_anterior END AS crescimento
FROM w a LEFT JOIN w b
  ON a.ANO IS NOT DISTINCT FROM b.ANO AND a.SG_UF_NOT = b.SG_UF_NOT AND b.SEM_NOT = a.SEM_NOT - 1
"""

TOP_DEATH_WEEKS_SQL = SILVER_CTE + f"""
SELECT * FROM (
  SELECT SG_UF_NOT, SEM_NOT, obitos, CAST(rank() OVER (PARTITION BY SG_UF_NOT ORDER BY obitos DESC) AS INTEGER) AS rank
  FROM (SELECT SG_UF_NOT, SEM_NOT, {DEATHS} AS obitos FROM silver GROUP BY ALL))
WHERE rank <= 3
"""

OUTCOMES_BY_BAND_COLUMNS_SQL = SILVER_CTE + """
SELECT SEM_NOT, SG_UF_NOT,
  count(*) FILTER (WHERE FAIXA_ETARIA = 'menor' AND EVOLUCAO IN (1, 9)) AS casos_menor,
  count(*) FILTER (WHERE FAIXA_ETARIA = 'adulto' AND EVOLUCAO IN (1, 9)) AS casos_adulto,
  count(*) FILTER (WHERE FAIXA_ETARIA = 'idoso' AND EVOLUCAO IN (1, 9)) AS casos_idoso,
  count(*) FILTER (WHERE FAIXA_ETARIA = 'menor' AND EVOLUCAO IN (2, 3)) AS obitos_menor,
  count(*) FILTER (WHERE FAIXA_ETARIA = 'adulto' AND EVOLUCAO IN (2, 3)) AS obitos_adulto,
  count(*) FILTER (WHERE FAIXA_ETARIA = 'idoso' AND EVOLUCAO IN (2, 3)) AS obitos_idoso
FROM silver GROUP BY ALL
"""

NUMBERS_IN_SEVERAL_WEEKS_SQL = SILVER_CTE + """
SELECT NU_NOTIFIC, count(DISTINCT SEM_NOT) AS semanas, min(SEM_NOT) AS primeira, max(SEM_NOT) AS ultima,
  count(*) AS linhas
FROM silver WHERE NU_NOTIFIC IS NOT NULL GROUP BY NU_NOTIFIC HAVING count(DISTINCT SEM_NOT) >= 2
"""

CARE_CONSISTENCY_SQL = SILVER_CTE + """
SELECT SG_UF_NOT, count(*) AS linhas,
  count(*) FILTER (WHERE UTI_BIN = 1 AND HOSPITALIZADO_BIN = 0) AS uti_sem_internacao,
  count(*) FILTER (WHERE SUPORT_VEN_BIN = 1 AND UTI_BIN = 0) AS ventilacao_sem_uti
FROM silver GROUP BY ALL
"""

DELAY_PROFILE_SQL = SILVER_CTE + f"""
SELECT ANO, SG_UF_NOT, count(*) AS linhas, avg(atraso) AS media_atraso, CAST(max(atraso) AS INTEGER) AS max_atraso,
  count(*) FILTER (WHERE atraso > 30) AS acima_30
FROM (SELECT *, datediff('day', d, CAST(ingested_at AS DATE)) AS atraso
      FROM (SELECT *, {ISO_DATE_SQL} AS d FROM silver) WHERE d IS NOT NULL)
GROUP BY ALL
"""

MOST_REPEATED_NUMBERS_SQL = """
SELECT * FROM (
  SELECT NU_NOTIFIC, count(*) AS linhas, count(DISTINCT SEM_NOT) AS semanas, count(DISTINCT SG_UF_NOT) AS estados,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM notifications WHERE NU_NOTIFIC IS NOT NULL GROUP BY NU_NOTIFIC)
WHERE rank <= 20
"""

STATE_ANOMALIES_SQL = f"""
SELECT SG_UF_NOT, count(*) AS linhas,
  CASE WHEN upper(trim(SG_UF_NOT)) IN ({", ".join(repr(s) for s in codes.STATE_CODES)}) THEN upper(trim(SG_UF_NOT)) END
    AS normalizado
FROM notifications
WHERE SG_UF_NOT IS NOT NULL AND SG_UF_NOT NOT IN ({", ".join(repr(s) for s in codes.STATE_CODES)})
GROUP BY SG_UF_NOT
"""

DATE_LAYOUTS_SQL = r"""
SELECT extract_file,
  CASE WHEN DT_NOTIFIC IS NULL THEN 'null'
       WHEN regexp_matches(DT_NOTIFIC, '^\d{4}-\d{2}-\d{2}$')
            AND try_strptime(DT_NOTIFIC, '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_matches(DT_NOTIFIC, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
            AND try_strptime(substr(DT_NOTIFIC, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso_time'
       WHEN regexp_matches(DT_NOTIFIC, '^\d{2}/\d{2}/\d{4}$')
            AND try_strptime(DT_NOTIFIC, '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS layout,
  count(*) AS linhas
FROM notifications GROUP BY ALL
"""

DUPLICATE_AUDIT_SQL = f"""
SELECT NU_NOTIFIC, SEM_NOT, count(*) AS copies, count(DISTINCT EVOLUCAO) AS distinct_outcomes,
  count(DISTINCT ({", ".join(codes.SOURCE_COLUMNS)})) > 1 AS conflicting
FROM notifications WHERE {VALID_SQL}
GROUP BY NU_NOTIFIC, SEM_NOT HAVING count(*) >= 2
"""

NULL_PROFILE_SQL = f"""
SELECT extract_file, coluna, linhas, nulos, nulos / linhas AS share FROM (
  SELECT extract_file, count(*) AS linhas,
    {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in codes.SOURCE_COLUMNS)}
  FROM notifications GROUP BY extract_file)
UNPIVOT (nulos FOR coluna IN ({", ".join(codes.SOURCE_COLUMNS)}))
"""

INVALID_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, {c} AS valor, count(*) AS linhas FROM notifications "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN {tuple(codes.ALLOWED_CODES.get(c, codes.DEFAULT_ALLOWED))} GROUP BY {c}"
    for c in codes.CODED_COLUMNS
)

WEEK_MISMATCH_SQL = f"""
SELECT row_id, DT_NOTIFIC, SEM_NOT, semana_data FROM (
  SELECT *, CAST(floor((dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) / 7) + 1 AS INTEGER) AS semana_data
  FROM (SELECT *, {ISO_DATE_SQL} AS d FROM notifications) WHERE d IS NOT NULL AND SEM_NOT IS NOT NULL)
WHERE SEM_NOT <> semana_data
"""

CLEANING_FUNNEL_SQL = SILVER_CTE + f"""
SELECT n.extract_file, count(*) AS linhas, count(*) FILTER (WHERE {VALID_SQL}) AS validas,
  coalesce(any_value(s.sobreviventes), 0) AS sobreviventes
FROM notifications n LEFT JOIN (SELECT extract_file, count(*) AS sobreviventes FROM silver GROUP BY 1) s
  USING (extract_file)
GROUP BY n.extract_file
"""

LATE_ROWS_SQL = f"""
SELECT extract_file, count(*) AS linhas, count(d) AS com_data,
  count(*) FILTER (WHERE datediff('day', d, CAST(ingested_at AS DATE)) > 90) AS atrasadas
FROM (SELECT *, {ISO_DATE_SQL} AS d FROM notifications) GROUP BY extract_file
"""

CASE_FATALITY_SQL = SILVER_CTE + f"""
SELECT ANO, FAIXA_ETARIA, VAC_COV_STATUS, {CASES} AS casos, {DEATHS} AS obitos,
  CASE WHEN casos + obitos > 0 THEN obitos / (casos + obitos) END AS letalidade
FROM silver GROUP BY ALL
"""

NORMALISED_STATE_OUTCOMES_SQL = SILVER_CTE + f"""
SELECT SEM_NOT,
  CASE WHEN upper(trim(SG_UF_NOT)) IN ({", ".join(repr(s) for s in codes.STATE_CODES)}) THEN upper(trim(SG_UF_NOT)) END
    AS UF,
  FAIXA_ETARIA, {CASES} AS casos, {DEATHS} AS obitos
FROM silver GROUP BY ALL
"""

SEVERITY_BY_COMORBIDITY_COUNT_SQL = SILVER_CTE + f"""
SELECT FAIXA_ETARIA, QTD_COMORBIDADES, count(*) AS linhas, {DEATHS} AS obitos,
  CAST(sum(UTI_BIN) AS BIGINT) AS casos_uti, obitos / linhas AS share_obito, casos_uti / linhas AS share_uti
FROM silver GROUP BY ALL
"""

AGE_DISTRIBUTION_SQL = SILVER_CTE + """
SELECT CASE WHEN EVOLUCAO IN (2, 3) THEN 'obito' WHEN EVOLUCAO IN (1, 9) THEN 'caso' ELSE 'outro' END AS classe,
  CAST(floor(NU_IDADE_N / 5) * 5 AS INTEGER) AS idade_de, count(*) AS linhas
FROM silver GROUP BY ALL
"""
