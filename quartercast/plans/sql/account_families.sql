-- uses: name_parents
WITH RECURSIVE links AS (
  SELECT DISTINCT one.parent_account, other.parent_account AS relative
  FROM name_parents AS one JOIN name_parents AS other USING (account_name)
), relatives AS (
  SELECT * FROM links
  UNION
  SELECT relatives.parent_account, links.relative
  FROM relatives JOIN links ON links.parent_account = relatives.relative
)
SELECT relatives.parent_account, min(relative) AS family, count(DISTINCT relative) AS parent_count,
       count(DISTINCT account_name) AS name_count
FROM relatives JOIN name_parents ON name_parents.parent_account = relative
GROUP BY ALL
