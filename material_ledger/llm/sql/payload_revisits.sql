-- Each page's payload size, and the first page with the same payload.
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
