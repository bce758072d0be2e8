SELECT detection_id, nivel_risco, frp, side, if(side = 'low', lower_fence, upper_fence) AS fence
FROM {{fenced}} WHERE side IS NOT NULL
