lex_words AS (SELECT term, valence FROM sentiment_lexicon WHERE kind = 'word'),
lex_negators AS (SELECT term FROM sentiment_lexicon WHERE kind = 'negator'),
headline_tokens AS (
  SELECT headline, list_transform(regexp_extract_all(headline, '\p{L}+'), lambda t: lower(t)) AS ts
  FROM (SELECT DISTINCT headline FROM score_texts) AS d
),
token_rows AS (
  SELECT headline, ts[i] AS tok, CASE WHEN i > 1 THEN ts[i - 1] END AS prev_tok
  FROM (SELECT headline, ts, generate_subscripts(ts, 1) AS i FROM headline_tokens) AS e
),
token_weights AS (
  SELECT r.headline,
         CASE WHEN n.term IS NOT NULL THEN 0.0
              WHEN w.valence IS NOT NULL THEN abs(w.valence) + 1 ELSE 1.0 END AS wt,
         CASE WHEN n.term IS NULL AND w.valence IS NOT NULL
              THEN CASE WHEN pn.term IS NOT NULL THEN -w.valence ELSE w.valence END END AS v
  FROM token_rows r
  LEFT JOIN lex_words w ON w.term = r.tok
  LEFT JOIN lex_negators n ON n.term = r.tok
  LEFT JOIN lex_negators pn ON pn.term = r.prev_tok
),
weight_sums AS (
  SELECT headline, sum(wt) AS tot,
         sum(CASE WHEN v > 0 THEN wt ELSE 0 END) AS pw,
         sum(CASE WHEN v < 0 THEN wt ELSE 0 END) AS nw
  FROM token_weights GROUP BY headline
),
shares AS (
  SELECT t.headline,
         CASE WHEN s.tot > 0 THEN s.pw / s.tot END AS pos,
         CASE WHEN s.tot > 0 THEN s.nw / s.tot END AS neg,
         CASE WHEN s.tot > 0 THEN (s.tot - s.pw - s.nw) / s.tot END AS neu
  FROM headline_tokens t LEFT JOIN weight_sums s ON s.headline = t.headline
),
headline_scores AS (
  SELECT headline, pos, neg, neu,
         round(CASE WHEN pos IS NULL THEN 0.0
                    WHEN pos >= neg AND pos >= neu THEN pos
                    WHEN neg >= neu THEN -neg ELSE 0.0 END, 6) AS score
  FROM shares
)
