"""Twin sensor analysis: disagreement metrics, change point detection and sensor fusion."""
