"""The end-to-end audit pipeline: requests, activity, forensics, reports and delivery."""
