-- Holds for URLs that need no escaping in a header field.
WITH captures AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY payload) AS last_page
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_page, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_page, NULL) AS refers_to,
       coalesce(nullif(url, ''), 'about:blank') AS url
FROM captures
