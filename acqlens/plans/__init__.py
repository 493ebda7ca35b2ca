"""Models of the build, from typed feeds to the daily report and its checks."""
