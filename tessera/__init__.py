"""tessera: classification and market-data jobs written as Spark plans.

Two halves share one DataFrame-in, DataFrame-out style:

* market and portfolio data -- constrained table loads, quote ingestion in
  batch or as a stream, positions, profit and loss, balance history;
* classification at scale -- text, tabular and image preparation, splits,
  Naive Bayes, logistic, tree, kernel and neural classifiers, metrics and
  model selection.
"""

__all__ = ["session"]
