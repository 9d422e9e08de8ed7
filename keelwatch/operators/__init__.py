"""DataFrame-to-DataFrame transformations.

Operators do not read sources or publish outputs. Those that choose an execution strategy based on
table size eagerly run a count or stage an intermediate result when called.
"""
