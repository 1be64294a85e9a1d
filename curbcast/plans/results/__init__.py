"""Jobs that merge, publish and score forecast results."""
