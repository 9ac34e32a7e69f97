WITH answered AS MATERIALIZED (
    SELECT a.*, CASE WHEN a.tool = 'failed_jobs' THEN coalesce(t.hours, 24) END AS hours
    FROM {{answer_questions}} a JOIN {{tag_questions}} t USING (request_id)
),
requests AS (FROM answered WHERE status = 'ok'),
parted AS (
    SELECT *,
           CASE WHEN status = 'ok' AND tool IN ('job_task_list', 'job_run_history')
                THEN string_split(regexp_replace(answer, '\n(  Task: |  Run \d)', chr(1) || '\1', 'g'), chr(1))
                ELSE [answer] END AS parts
    FROM answered
),
pieces AS (
    SELECT request_id, unnest(range(len(parts))) AS piece_no, unnest(parts) AS piece FROM parted
    UNION ALL
    SELECT request_id, piece_no, piece FROM requests JOIN {{report_failed_jobs}} USING (hours) WHERE piece_no > 0
    UNION ALL
    SELECT request_id, piece_no, piece
    FROM requests JOIN {{views/lineage_texts}} USING (job_id)
    WHERE tool = 'job_lineage' AND piece_no > 0
)
SELECT request_id, piece_no, status, hours, piece, error FROM pieces JOIN answered USING (request_id)
