"""The twelve models that transform the raw exports into the daily mart, each defined as a function of its inputs."""
