"""lexiclass: weakly supervised text classification as Spark DataFrame jobs.

Sentence rows are assembled into documents, labelled from a keyword lexicon,
stripped of those keywords, balanced and split reproducibly, turned into TF-IDF
features and used to train naive Bayes and logistic regression models. Every
step is a DataFrame -> DataFrame function, so Catalyst plans and distributes
the work; fitted state (vocabulary, IDF, coefficients) is kept in tables.

Subpackages:

- ``functions``: Column expression builders (lexicon matching, whitespace,
  tokens, seeded hashes, array arithmetic) and shared constants.
- ``sources``: readers and writers for tables, sentence CSV files, split
  manifests, model tables and metric files.
- ``operators``: the DataFrame operators themselves.
- ``plans``: runnable jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
