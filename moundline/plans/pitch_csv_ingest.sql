WITH typed AS (
    SELECT line_id, list_count(fields) AS filled,
           {pitch_id: bigints[1], game_pk: bigints[2], game_date: dates[3], inning_half: fields[4],
            at_bat: ints[5], pitch_number: ints[6], pitcher_id: bigints[7], pitcher_hand: fields[8],
            batter_id: bigints[9], batter_hand: fields[10], pitch_type: fields[11],
            start_speed: doubles[12], spin_rate: doubles[13], extension: doubles[14],
            ax: doubles[15], az: doubles[16], x0: doubles[17], z0: doubles[18],
            vx0: doubles[19], vy0: doubles[20], vz0: doubles[21],
            balls: ints[22], strikes: ints[23],
            play_description: fields[24], event_type: fields[25]} AS pitch
    FROM {{line_fields}}
    WHERE delivery = 'pitches' AND len(fields) = 25
), lines AS (
    SELECT line_id, filled, pitch.* FROM typed
)
SELECT * EXCLUDE (filled)
FROM lines
WHERE pitch_id IS NOT NULL
  AND filled = list_count([UNPACK(COLUMNS(* EXCLUDE (line_id, filled))::VARCHAR)])
