"""Plans for the ad impression and click topics: joins, attribution, audiences and click fraud."""
