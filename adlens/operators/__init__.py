"""DataFrame operators: request assembly, blending, slate metrics, experiments,
log reconciliation and profiling.  Each function takes and returns DataFrames
and leaves the physical plan to Catalyst."""
