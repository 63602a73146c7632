"""Reports on bumps, flights, sensors and the radio link, built from the operators.

Functions that take recorder series expect complete samples (see ``operators.series.drop_incomplete_samples``)
and attitudes within range; those that take ``messages`` expect decoded, well-formed messages.
"""
