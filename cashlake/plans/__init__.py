"""Whole-layer jobs: raw exports to the refined ledger, the ledger to the star schema,
and publishing. Plain functions composing the operators; they write their outputs."""
