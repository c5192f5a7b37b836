"""SQL text shared by the statements that restate jobs as plain SQL.

The fragments spell out in SQL what the Column builders in
``lexiclass.functions`` compute: document assembly, keyword counts, labels,
keyword stripping, white space and tokens. They follow the lexicon and stop
list constants, so a changed constant changes both sides.
"""

from __future__ import annotations

from lexiclass.functions.lexicon import ENGLISH_STOP_WORDS, MEDICAL_LEXICON, Lexicon

WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"

DOCUMENTS_CTE = r"""documents AS (
  SELECT abstract_id AS doc_id,
    string_agg(coalesce(abstract_text, 'nan'), ' '
               ORDER BY line_number ASC NULLS LAST, coalesce(abstract_text, 'nan')) AS text
  FROM abstract_lines WHERE abstract_id IS NOT NULL GROUP BY abstract_id)"""


def sql_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def count_expr(text: str, needle: str) -> str:
    """Non-overlapping occurrences of ``needle`` in ``text``."""
    lit = sql_literal(needle)
    return f"((length({text}) - length(replace({text}, {lit}, ''))) // {len(needle)})"


def score_exprs(lexicon: Lexicon = MEDICAL_LEXICON, text: str = "text") -> dict[str, str]:
    out = {}
    for cls, kws in lexicon.keywords.items():
        parts = [count_expr(f"lower({text})", kw.lower()) for kw in kws]
        out[f"{cls.lower()}_score"] = "CAST(" + " + ".join(parts) + " AS BIGINT)"
    return out


def label_exprs(lexicon: Lexicon = MEDICAL_LEXICON) -> tuple[str, str]:
    """(label, reason) expressions over the score columns."""
    cols = [f"{c.lower()}_score" for c in lexicon.class_order]
    top = f"greatest({', '.join(cols)})"
    n_top = " + ".join(f"CASE WHEN {c} = {top} THEN 1 ELSE 0 END" for c in cols)
    winner = "CASE " + " ".join(f"WHEN {c} = {top} THEN {sql_literal(cls)}"
                                for c, cls in zip(cols, lexicon.class_order)) + " END"
    fallback = sql_literal(lexicon.default_class)
    label = f"CASE WHEN {top} = 0 THEN {fallback} WHEN ({n_top}) > 1 THEN {fallback} ELSE {winner} END"
    reason = f"CASE WHEN {top} = 0 THEN 'no_match' WHEN ({n_top}) > 1 THEN 'tie' ELSE 'winner' END"
    return label, reason


def strip_expr(text: str, lexicon: Lexicon = MEDICAL_LEXICON) -> str:
    """Whole-word removal: neighbours are captured and put back, twice, so
    adjacent terms sharing a separator are both removed."""
    alt = "|".join(t.replace(" ", r"\x20") for t in lexicon.strip_terms())
    pattern = sql_literal(f"(?i)(^|{NON_WORD})(?:{alt})($|{NON_WORD})")
    once = f"regexp_replace({text}, {pattern}, '\\1\\2', 'g')"
    return f"regexp_replace({once}, {pattern}, '\\1\\2', 'g')"


def normalize_expr(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WS}+', ' ', 'g'), ' ')"


def clean_expr(text: str, lexicon: Lexicon = MEDICAL_LEXICON) -> str:
    return normalize_expr(strip_expr(text, lexicon))


def word_count_expr(text: str) -> str:
    return f"CAST(len(regexp_extract_all({text}, '[^{WS[1:-1]}]+')) AS BIGINT)"


def tokens_expr(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '{WORD}{{2,}}')"


def stop_words_list(words=ENGLISH_STOP_WORDS) -> str:
    return "[" + ", ".join(sql_literal(w) for w in words) + "]"


def labelled_ctes(lexicon: Lexicon = MEDICAL_LEXICON) -> str:
    """``documents``, ``scored`` and ``labelled(doc_id, label, reason, text)``."""
    scores = ",\n    ".join(f"{e} AS {n}" for n, e in score_exprs(lexicon).items())
    label, reason = label_exprs(lexicon)
    return f"""{DOCUMENTS_CTE},
scored AS (
  SELECT doc_id, text,
    {scores}
  FROM documents),
labelled AS (
  SELECT doc_id, {label} AS label, {reason} AS reason, {clean_expr('text', lexicon)} AS text
  FROM scored)"""


def tokens_ctes(source: str, keep: str = "doc_id") -> str:
    """``toks(<keep>, tk)``: tokens without stop words; ``terms(<keep>, term)``:
    unigrams and bigrams of them; ``tf(<keep>, term, tf)``."""
    return f"""toks AS (
  SELECT {keep}, list_filter({tokens_expr('text')}, lambda x: NOT list_contains({stop_words_list()}, x)) AS tk
  FROM {source}),
terms AS (
  SELECT {keep}, unnest(tk) AS term FROM toks
  UNION ALL
  SELECT {keep}, unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS term FROM toks),
tf AS (SELECT {keep}, term, count(*) AS tf FROM terms GROUP BY ALL)"""


def hash_split_ctes(source: str = "labelled", fraction: float = 0.2, seed: int = 42) -> str:
    """``corpus(doc_id, label, text, split)``: within each label the lowest
    ``md5('<seed>:split:' || doc_id)`` documents are test, ``ceil(fraction n)``
    in all, shared by largest remainder with ties by label."""
    return f"""cnt AS (SELECT label, count(*) AS n_c FROM {source} GROUP BY label),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(CAST({fraction} AS DOUBLE) * sum(n_c)) AS BIGINT) AS t FROM cnt),
alloc0 AS (SELECT label, (t * n_c) // n AS base, (t * n_c) % n AS rem, t FROM cnt, tot),
alloc AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                   <= max(t) OVER () - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM alloc0),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY label ORDER BY md5('{seed}:split:' || doc_id), doc_id) AS r
           FROM {source} s),
corpus AS (SELECT doc_id, label, text, CASE WHEN r <= quota THEN 'test' ELSE 'train' END AS split
           FROM ranked JOIN alloc USING (label))"""


def naive_bayes_ctes(alpha: float = 0.05, min_df: int = 5, max_features: int = 50_000) -> str:
    """From ``corpus`` and ``tf``: ``vocab``, ``weights``, ``model`` (label,
    term_id, term, coefficient), ``prior`` and ``scored`` test predictions
    (doc_id, label, prediction, probability)."""
    return f"""train_docs AS (SELECT doc_id, label FROM corpus WHERE split = 'train'),
ntrain AS (SELECT count(*) AS n FROM train_docs),
stats AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf JOIN train_docs USING (doc_id) GROUP BY term),
vocab0 AS (SELECT term, df, total FROM stats WHERE df >= {min_df} ORDER BY total DESC, term LIMIT {max_features}),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, term, df,
                 ln((1 + n) / (1 + df)) + 1 AS idf FROM vocab0, ntrain),
raw AS (SELECT doc_id, term_id, (1 + ln(tf)) * idf AS w FROM tf JOIN vocab USING (term)),
weights AS (SELECT doc_id, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw),
classes AS (SELECT DISTINCT label FROM train_docs),
sums AS (SELECT label, term_id, sum(weight) AS s FROM weights JOIN train_docs USING (doc_id) GROUP BY ALL),
grid AS (SELECT c.label, v.term_id, v.term, coalesce(sums.s, 0) AS s
         FROM classes c CROSS JOIN vocab v LEFT JOIN sums USING (label, term_id)),
vsize AS (SELECT count(*) AS v FROM vocab),
totals AS (SELECT label, sum(s) AS total FROM grid GROUP BY label),
coef AS (SELECT label, term_id, term, ln((s + {alpha}) / (total + {alpha} * v)) AS coefficient
         FROM grid JOIN totals USING (label), vsize),
prior AS (SELECT label, ln(count(*) / max(n)) AS coefficient FROM train_docs, ntrain GROUP BY label),
model AS (SELECT label, term_id, term, coefficient FROM coef
          UNION ALL SELECT label, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), coefficient FROM prior),
test_docs AS (SELECT doc_id, label FROM corpus WHERE split = 'test'),
dot AS (SELECT w.doc_id, c.label AS cls, sum(w.weight * c.coefficient) AS d
        FROM weights w JOIN test_docs USING (doc_id) JOIN coef c USING (term_id) GROUP BY ALL),
sc AS (SELECT t.doc_id, t.label, p.label AS cls, p.coefficient + coalesce(d.d, 0) AS score
       FROM test_docs t CROSS JOIN prior p LEFT JOIN dot d ON d.doc_id = t.doc_id AND d.cls = p.label),
shifted AS (SELECT *, exp(score - max(score) OVER (PARTITION BY doc_id)) AS e,
                   row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, cls) AS pos FROM sc),
soft AS (SELECT *, e / sum(e) OVER (PARTITION BY doc_id) AS p FROM shifted),
nb_scored AS (SELECT doc_id, label, max(CASE WHEN pos = 1 THEN cls END) AS prediction,
                  list(p ORDER BY cls) AS probability FROM soft GROUP BY doc_id, label)"""
