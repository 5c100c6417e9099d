"""Column functions: clock parsing and rendering, ISO durations, slot keys."""
