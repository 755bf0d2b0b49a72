WITH RECURSIVE items AS (
    SELECT item_id, ticker, CAST(published_at AS DATE) AS date,
           list_sort(list_distinct(list_transform(
               regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS words
    FROM wire_headlines
    WHERE regexp_matches(title, '[\p{L}\p{Nd}]')
),
pairs AS (
    SELECT a.item_id AS a, b.item_id AS b
    FROM items a JOIN items b ON a.ticker = b.ticker AND a.item_id <> b.item_id
    WHERE len(list_intersect(a.words, b.words)) * 17 >= 7 * (len(a.words) + len(b.words))
),
linked AS (
    SELECT item_id AS item, item_id AS other FROM items
    UNION
    SELECT linked.item, pairs.b FROM linked JOIN pairs ON linked.other = pairs.a
),
clusters AS (
    SELECT item AS item_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM linked GROUP BY item
)
SELECT item_id, ticker, date, cluster_id, cluster_size,
       1.0::DOUBLE / count(*) OVER (PARTITION BY cluster_id, date) AS weight
FROM items JOIN clusters USING (item_id)
