"""Individual steps of the four main jobs, exposed as standalone queries.

Each runs the job's own operators up to an intermediate step, to help debug unexpected results.
"""
