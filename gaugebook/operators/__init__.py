"""DataFrame-to-DataFrame transformations for metrics and cards. None of them take file paths.

Many accept optional batch columns that partition the samples into independent batches. This lets a
single job process thousands of exports while evaluating each one separately.
"""
