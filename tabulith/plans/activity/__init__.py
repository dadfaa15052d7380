"""Repository activity analytics based on commit, issue and pull request exports."""
