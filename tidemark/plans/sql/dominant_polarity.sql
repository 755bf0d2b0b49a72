-- round: pos, neg, neu
WITH {headline_scores}
SELECT headline, pos, neg, neu,
       CASE WHEN pos IS NULL THEN 'none' WHEN pos >= neg AND pos >= neu THEN 'pos'
            WHEN neg >= neu THEN 'neg' ELSE 'neu' END AS polarity,
       score
FROM headline_scores
