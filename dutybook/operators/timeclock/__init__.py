"""Time clock operators for employees and their shifts. A shift without a clock-out is open."""
