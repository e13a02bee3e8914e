"""Product analytics and experimentation for a retail bank app, as Spark DataFrame jobs.

Modules:
    sources    -- declared schemas, readers, staging and sinks
    functions  -- column expressions: statistics, hashing-based uniforms, ranking helpers
    operators  -- DataFrame-in, DataFrame-out building blocks (funnels, ledger, retention,
                  economics, changepoints, experiments, CUPED, uplift, quality checks, metrics,
                  grading)
    plans      -- named jobs that bind the operators to the raw tables
    streaming  -- continuously maintained tables (milestones from an event stream, ledger merges)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
