SELECT * FROM mart_channel_performance
