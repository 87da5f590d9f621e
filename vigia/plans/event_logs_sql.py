"""Expected-result SQL (DuckDB dialect) stating what the event-log jobs return, over a view
named ``event_log_lines``."""

from __future__ import annotations

EVENTS_CTE = """
WITH ev AS (
  SELECT regexp_replace(split_part(path, '/', 1), '^eventlog_v2_', '') AS app_id, path, line_no,
         CAST(line AS JSON) AS j
  FROM event_log_lines
  WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
), te AS (
  SELECT app_id,
    CAST(j->>'$."Stage ID"' AS INTEGER) AS stage_id,
    CAST(j->>'$."Stage Attempt ID"' AS INTEGER) AS stage_attempt,
    j->>'$."Task End Reason".Reason' AS reason,
    j->>'$."Task Info".Host' AS host,
    CAST(j->>'$."Task Info"."Launch Time"' AS BIGINT) AS launch_time,
    CAST(j->>'$."Task Info"."Finish Time"' AS BIGINT) AS finish_time,
    CAST(j->>'$."Task Metrics"."Executor Run Time"' AS BIGINT) AS run_time,
    coalesce(CAST(j->>'$."Task Metrics"."Executor Run Time"' AS BIGINT), 0) AS executor_run_time,
    coalesce(CAST(j->>'$."Task Metrics"."Executor CPU Time"' AS BIGINT), 0) AS executor_cpu_time,
    coalesce(CAST(j->>'$."Task Metrics"."JVM GC Time"' AS BIGINT), 0) AS jvm_gc_time,
    coalesce(CAST(j->>'$."Task Metrics"."Disk Bytes Spilled"' AS BIGINT), 0) AS disk_bytes_spilled,
    coalesce(CAST(j->>'$."Task Metrics"."Memory Bytes Spilled"' AS BIGINT), 0) AS memory_bytes_spilled,
    coalesce(CAST(j->>'$."Task Metrics"."Input Metrics"."Bytes Read"' AS BIGINT), 0) AS input_bytes_read,
    coalesce(CAST(j->>'$."Task Metrics"."Input Metrics"."Records Read"' AS BIGINT), 0) AS input_records_read,
    coalesce(CAST(j->>'$."Task Metrics"."Output Metrics"."Bytes Written"' AS BIGINT), 0) AS output_bytes_written,
    coalesce(CAST(j->>'$."Task Metrics"."Output Metrics"."Records Written"' AS BIGINT), 0) AS output_records_written,
    coalesce(CAST(j->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"' AS BIGINT), 0)
      AS shuffle_bytes_written
  FROM ev WHERE j->>'$.Event' = 'SparkListenerTaskEnd'
)
"""

_SUMS = """count(*) AS tasks,
  CAST(sum(executor_run_time) AS BIGINT) AS executor_run_time, CAST(sum(executor_cpu_time) AS BIGINT) AS executor_cpu_time,
  CAST(sum(jvm_gc_time) AS BIGINT) AS jvm_gc_time, CAST(sum(disk_bytes_spilled) AS BIGINT) AS disk_bytes_spilled,
  CAST(sum(input_bytes_read) AS BIGINT) AS input_bytes_read, CAST(sum(input_records_read) AS BIGINT) AS input_records_read,
  CAST(sum(output_bytes_written) AS BIGINT) AS output_bytes_written,
  CAST(sum(output_records_written) AS BIGINT) AS output_records_written,
  CAST(sum(shuffle_bytes_written) AS BIGINT) AS shuffle_bytes_written"""

RUN_TASK_TOTALS_SQL = EVENTS_CTE + f"SELECT app_id, {_SUMS} FROM te GROUP BY app_id"

STAGE_TASK_TOTALS_SQL = EVENTS_CTE + f"SELECT app_id, stage_id, stage_attempt, {_SUMS} FROM te GROUP BY ALL"

STAGE_SKEW_SQL = EVENTS_CTE + """
SELECT app_id, stage_id, count(*) AS tasks, CAST(quantile_disc(run_time, 0.5) AS BIGINT) AS mediana,
  max(run_time) AS maximo,
  CASE WHEN quantile_disc(run_time, 0.5) <> 0 THEN max(run_time) / quantile_disc(run_time, 0.5) END AS razao
FROM te WHERE reason = 'Success' AND run_time IS NOT NULL GROUP BY ALL
"""

FAILED_TASKS_SQL = EVENTS_CTE + """
SELECT app_id, stage_id, reason, count(*) AS tarefas, count(DISTINCT host) AS hosts
FROM te WHERE reason IS DISTINCT FROM 'Success' GROUP BY ALL
"""

APP_DURATIONS_SQL = EVENTS_CTE + """
SELECT app_id, epoch_ms(s) AS inicio, epoch_ms(e) AS fim, e - s AS duracao_ms, jobs, e IS NOT NULL AS completa
FROM (
  SELECT app_id,
    min(CAST(j->>'$.Timestamp' AS BIGINT)) FILTER (WHERE j->>'$.Event' = 'SparkListenerApplicationStart') AS s,
    max(CAST(j->>'$.Timestamp' AS BIGINT)) FILTER (WHERE j->>'$.Event' = 'SparkListenerApplicationEnd') AS e,
    count(*) FILTER (WHERE j->>'$.Event' = 'SparkListenerJobStart') AS jobs,
    count(*) FILTER (WHERE j->>'$.Event' = 'SparkListenerApplicationStart') AS starts
  FROM ev GROUP BY app_id)
WHERE starts > 0
"""

JOB_DURATIONS_SQL = EVENTS_CTE + """
, js AS (
  SELECT app_id, CAST(j->>'$."Job ID"' AS INTEGER) AS job_id, CAST(j->>'$."Submission Time"' AS BIGINT) AS sub,
    CAST(json_array_length(j, '$."Stage IDs"') AS INTEGER) AS estagios
  FROM ev WHERE j->>'$.Event' = 'SparkListenerJobStart'),
je AS (
  SELECT app_id, CAST(j->>'$."Job ID"' AS INTEGER) AS job_id, max(CAST(j->>'$."Completion Time"' AS BIGINT)) AS done,
    max(j->>'$."Job Result".Result') AS resultado
  FROM ev WHERE j->>'$.Event' = 'SparkListenerJobEnd' GROUP BY ALL)
SELECT js.app_id, js.job_id, epoch_ms(sub) AS submetido, epoch_ms(done) AS concluido, done - sub AS duracao_ms,
  estagios, resultado
FROM js LEFT JOIN je ON js.app_id = je.app_id AND js.job_id = je.job_id
"""

INCOMPLETE_LOGS_SQL = """
SELECT * FROM (
  SELECT regexp_replace(split_part(path, '/', 1), '^eventlog_v2_', '') AS app_id,
    count(DISTINCT path) AS arquivos, count(*) AS linhas,
    count(*) FILTER (WHERE NOT (coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false))) AS invalidas,
    coalesce(bool_or(CASE WHEN coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
                          THEN json_extract_string(line, '$.Event') = 'SparkListenerApplicationEnd' END), false)
      AS tem_fim
  FROM event_log_lines GROUP BY 1)
WHERE invalidas > 0 OR NOT tem_fim
"""

EVENT_TYPES_SQL = EVENTS_CTE + "SELECT app_id, j->>'$.Event' AS event, count(*) AS linhas FROM ev GROUP BY ALL"

GC_SHARE_SQL = EVENTS_CTE + """
SELECT app_id, run_ms, gc_ms, CASE WHEN run_ms <> 0 THEN gc_ms / run_ms END AS gc_share,
  CASE WHEN run_ms <> 0 THEN cpu_ns / (run_ms * 1000000.0) END AS cpu_share
FROM (SELECT app_id, CAST(sum(executor_run_time) AS BIGINT) AS run_ms, CAST(sum(jvm_gc_time) AS BIGINT) AS gc_ms,
        sum(executor_cpu_time) AS cpu_ns FROM te GROUP BY app_id)
"""

SPILL_TOP_STAGES_SQL = EVENTS_CTE + """
SELECT * FROM (
  SELECT app_id, stage_id, disco, memoria, CAST(rank() OVER (ORDER BY disco DESC) AS INTEGER) AS rank
  FROM (SELECT app_id, stage_id, CAST(sum(disk_bytes_spilled) AS BIGINT) AS disco,
          CAST(sum(memory_bytes_spilled) AS BIGINT) AS memoria FROM te GROUP BY ALL)
  WHERE disco > 0)
WHERE rank <= 10
"""

HOST_LOAD_SQL = EVENTS_CTE + """
SELECT app_id, host, count(*) AS tarefas, count(*) FILTER (WHERE reason IS DISTINCT FROM 'Success') AS falhas,
  CAST(sum(executor_run_time) AS BIGINT) AS tempo_ms
FROM te GROUP BY ALL
"""

STAGE_WALL_TIMES_SQL = EVENTS_CTE + """
, t AS (SELECT app_id, stage_id, stage_attempt, count(*) AS tarefas_terminadas, min(launch_time) AS first_launch,
          max(finish_time) AS last_finish FROM te GROUP BY ALL),
d AS (SELECT app_id, CAST(j->>'$."Stage Info"."Stage ID"' AS INTEGER) AS stage_id,
          CAST(j->>'$."Stage Info"."Stage Attempt ID"' AS INTEGER) AS stage_attempt,
          max(CAST(j->>'$."Stage Info"."Number of Tasks"' AS INTEGER)) AS tarefas_previstas,
          max(CAST(j->>'$."Stage Info"."Completion Time"' AS BIGINT)) AS done
      FROM ev WHERE j->>'$.Event' = 'SparkListenerStageCompleted' GROUP BY ALL)
SELECT coalesce(t.app_id, d.app_id) AS app_id, coalesce(t.stage_id, d.stage_id) AS stage_id,
  coalesce(t.stage_attempt, d.stage_attempt) AS stage_attempt, tarefas_previstas,
  coalesce(tarefas_terminadas, 0) AS tarefas_terminadas, epoch_ms(first_launch) AS inicio,
  epoch_ms(coalesce(done, last_finish)) AS fim, coalesce(done, last_finish) - first_launch AS duracao_ms,
  done IS NOT NULL AS completa
FROM t FULL OUTER JOIN d ON t.app_id = d.app_id AND t.stage_id = d.stage_id AND t.stage_attempt = d.stage_attempt
"""

TASK_CONCURRENCY_SQL = EVENTS_CTE + """, tasks AS (
  SELECT app_id, launch_time AS de, finish_time AS ate FROM te WHERE finish_time > launch_time
), moments AS (
  SELECT app_id, t, lead(t) OVER (PARTITION BY app_id ORDER BY t) - t AS ms
  FROM (SELECT app_id, de AS t FROM tasks UNION SELECT app_id, ate FROM tasks)
), busy AS (
  SELECT m.app_id, t, any_value(ms) AS ms, count(de) AS n
  FROM moments m LEFT JOIN tasks k ON k.app_id = m.app_id AND de <= t AND ate > t
  GROUP BY m.app_id, t
), totals AS (
  SELECT app_id, count(*) AS tarefas, max(ate) - min(de) AS duracao_ms, sum(ate - de) AS trabalho FROM tasks GROUP BY app_id
)
SELECT app_id, tarefas, duracao_ms, max(n) AS pico, trabalho / duracao_ms AS media,
  CAST(coalesce(sum(ms) FILTER (WHERE n = 0), 0) AS BIGINT) AS ocioso_ms,
  CAST(coalesce(sum(ms) FILTER (WHERE n = 1), 0) AS BIGINT) AS sozinha_ms
FROM busy JOIN totals USING (app_id) GROUP BY app_id, tarefas, duracao_ms, trabalho
"""
