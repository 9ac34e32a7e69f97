SELECT request_id, piece_no, coalesce(piece, error) AS piece FROM {{views/reply_pieces}}
