WITH pieces AS MATERIALIZED {{views/reply_pieces}},
replies AS (SELECT request_id, md5(string_agg(piece, chr(10) ORDER BY piece_no)) AS reply FROM pieces GROUP BY ALL),
homes AS (
    SELECT request_id, min(request_id) OVER (PARTITION BY reply) AS stored_under FROM replies WHERE reply IS NOT NULL
)
SELECT request_id, piece_no, status, hours, stored_under, piece
FROM pieces LEFT JOIN homes USING (request_id)
WHERE piece_no = 0 OR request_id = stored_under
