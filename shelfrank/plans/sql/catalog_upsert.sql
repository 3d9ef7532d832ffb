SELECT * EXCLUDE (change_id),
       CASE WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'inserted'
            WHEN change_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT * FROM books UNION ALL BY NAME SELECT * FROM book_updates)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
