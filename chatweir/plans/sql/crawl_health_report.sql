-- uses: live_listing_history
WITH pages AS (
    SELECT DISTINCT *, coalesce(http_status = 200 AND try(json_type(body)) = 'OBJECT', false) AS good
    FROM live_pages
)
SELECT crawl_id, min(round_at) AS round_at, count(*) AS page_count, count(*) FILTER (NOT good) AS bad_page_count,
       coalesce(sum(listings), 0)::BIGINT AS listing_count,
       last(CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT good THEN 'bad_body'
                 WHEN try(body ->> '$.content.page.next') <> '' THEN 'unfinished' ELSE 'complete' END
            ORDER BY page_id) AS outcome
FROM pages
LEFT JOIN (SELECT page_id, count(*) AS listings FROM live_listing_history GROUP BY page_id) USING (page_id)
GROUP BY crawl_id
