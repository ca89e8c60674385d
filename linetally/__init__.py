"""linetally: batch and streaming analytics over raw CSV lines and text corpora on Spark.

Jobs count voters per district from polling-station result files, sum tax
amounts per state and income category from tax summary files, and count
words and adjacent word pairs in a text corpus.  Everything runs as Spark
DataFrame plans built from built-in functions.
"""
