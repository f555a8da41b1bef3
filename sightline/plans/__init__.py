"""Multi-step jobs: rollup refresh, snapshot merge, incremental refresh, the nightly import, SQL views."""
