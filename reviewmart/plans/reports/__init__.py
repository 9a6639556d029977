"""The eleven standard reports and the code that publishes them for BI tools."""
