WITH site_rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), spam_words AS (
    SELECT unnest(['bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'viagra', 'xxx']) AS word
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), by_site AS (
    SELECT a.page_id, r.host || r.path AS rule, r.verdict
    FROM addresses a
    JOIN site_rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY a.page_id ORDER BY length(r.host || r.path) DESC) = 1
), spam_hits AS (
    SELECT page_id, '*^' || word || '^*' AS pattern
    FROM addresses JOIN spam_words ON list_contains(regexp_extract_all(host, '[A-Za-z0-9]+'), word)
    UNION ALL
    SELECT page_id, '*/*^' || word || '^'
    FROM addresses JOIN spam_words ON list_contains(regexp_extract_all(path, '[A-Za-z0-9]+'), word)
), by_spam AS (
    SELECT page_id, pattern
    FROM spam_hits
    WHERE page_id NOT IN (SELECT page_id FROM by_site)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(by_site.verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       pattern AS spam_pattern
FROM addresses LEFT JOIN by_site USING (page_id) LEFT JOIN by_spam USING (page_id)
