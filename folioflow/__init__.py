"""folioflow: stock-portfolio analytics on Spark DataFrames.

The package answers portfolio, price, risk, stock-list and friend-graph
questions for every key at once, and applies ordered logs of write requests
(cash movements, trades, friend requests) as distributed folds.

Layout:
    sources/    typed readers, conformers and sinks for the app tables
    functions/  reusable column expressions (time, money, text matching)
    operators/  the analytics and write operators, DataFrame in, DataFrame out
    plans/      named jobs that read a table folder and run an operator
    streaming/  Structured Streaming versions of the write operators
"""

__version__ = "0.1.0"
