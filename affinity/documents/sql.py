"""What the document queries return, stated in DuckDB SQL with no regard for cost. The tests compare the two."""

_SCORES = """counts AS (
    SELECT word, doc_id, count(*) AS f
    FROM (SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM documents) GROUP BY ALL),
frequencies AS (
    SELECT *, f / max(f) OVER (PARTITION BY doc_id) AS tf, count(*) OVER (PARTITION BY word) AS n FROM counts),
scores AS (
    SELECT *, tf * idf AS tf_idf
    FROM (SELECT *, log2((SELECT count(text) FROM documents) / n) AS idf FROM frequencies))"""

DOCUMENT_TERM_FREQUENCY = f"WITH {_SCORES} SELECT word, doc_id, f, tf FROM scores"

WORD_IDF = f"WITH {_SCORES} SELECT DISTINCT word, n, idf FROM scores"

WORD_IDF_APPROX = f"SELECT word, n AS n_estimate, idf AS idf_estimate FROM ({WORD_IDF})"

DOCUMENT_TFIDF = f"WITH {_SCORES} SELECT word, doc_id, tf, idf, tf_idf FROM scores"

DOCUMENT_KEYWORDS = f"""
WITH {_SCORES}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(tf_idf, 9) DESC, word)::INT AS rank,
       word, tf_idf
FROM scores QUALIFY rank <= 10"""

MOST_SIGNIFICANT_DOC = f"""
WITH {_SCORES}
SELECT word, doc_id, tf_idf FROM scores
QUALIFY row_number() OVER (PARTITION BY word ORDER BY round(tf_idf, 9) DESC, doc_id) = 1"""

MOST_SIGNIFICANT_DOCS = f"""
WITH {_SCORES}
SELECT doc_id, row_number() OVER (ORDER BY round(sum(tf_idf), 9) DESC, doc_id) AS rank, sum(tf_idf) AS score
FROM scores WHERE word IN ('are', 'beautiful', 'bee') GROUP BY doc_id"""

DOCUMENT_SEARCH = f"""
WITH {_SCORES},
sums AS (
    SELECT item_id, doc_id, sum(tf_idf) AS score
    FROM (SELECT item_id, unnest(string_split(text, ' ')) AS word FROM benchmark) JOIN scores USING (word)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank,
       doc_id, score
FROM sums QUALIFY rank <= 2"""
