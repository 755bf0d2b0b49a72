-- round: pos, neg, neu
WITH {headline_scores}
SELECT headline, pos, neg, neu, score FROM headline_scores
