"""Jobs that build, validate, publish and maintain the stored tables."""
