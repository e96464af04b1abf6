-- uses: dashboard_channel_history
SELECT * FROM dashboard_channel_history WHERE lower(nickname) = 'quillo_fen'
