"""Models trained on tracker data: return risk, transit time, return reasons and area segments."""
