"""Models fitted to stake tracks.

Spark reduces the data to a bounded number of sums or counts, or splits it into small independent
problems, one per stake or map tile. No model depends on row order or partitioning.
"""
