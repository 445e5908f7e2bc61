"""Build orchestration: model dependencies, materialization and stop conditions."""
