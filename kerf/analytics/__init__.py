"""Production analytics built on the timeline, across days, machines, programs and operators."""
