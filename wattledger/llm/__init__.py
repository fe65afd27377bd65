"""Training corpus preparation: filtering, deduplication, decontamination and packing.

Nothing else in the library depends on this package.
"""
