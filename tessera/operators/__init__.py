"""Reusable table operators: joins and cogroups with collection semantics, sampling,
bounded estimates, quantiles, user-defined aggregates, positions and iteration."""
