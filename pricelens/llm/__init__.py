"""Training-data preparation: filtering, deduplication, scoring, packing and
archiving of text corpora, each as an operator on Spark DataFrames."""
