"""Reusable plan pieces built from DataFrame operations.

- `ordered`: previous/next row within a group without one task per group;
- `intervals`: overlap join of time ranges via time buckets;
- `integrity`: key, uniqueness, required-column and reference checks;
- `dense`: distributed dense row numbers, exact seeded samples, permuted indices;
- `pairs`: sampling matched pairs without building all pairs of a key;
- `graph`: connected components by label propagation with checkpoints.
"""
