-- Which pages are archived as responses, and which revisit an earlier page with the same payload.
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT *, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original FROM pages)
