SELECT rel_path,
       (max(cell) FILTER (column_name = 'answer_id'))::BIGINT AS answer_id,
       (max(cell) FILTER (column_name = 'contact_id'))::BIGINT AS contact_id,
       (max(cell) FILTER (column_name = 'score'))::DOUBLE AS score,
       max(cell) FILTER (column_name = 'comment') AS comment,
       max(cell) FILTER (column_name = 'fax') AS fax,
       (max(cell) FILTER (column_name = 'answered_on'))::DATE AS answered_on,
       max(cell) FILTER (column_name = 'channel') AS channel
FROM @directory_cells
WHERE starts_with(rel_path, 'survey_answers/') AND position > 0
GROUP BY rel_path, position
